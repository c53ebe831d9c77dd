"""Sequential pure-Python reference implementation of the tracker, used to verify the Spark jobs."""

from collections import Counter, defaultdict

from tests import plain_documents as plain
from tests.support import read_input_records


class ReferenceScraper:
    """Computes the expected results of each scrape run from a directory of input tables."""

    def __init__(self, folder: str):
        self.runs = sorted(
            read_input_records(folder, "scrape_runs"), key=lambda run: run["run_id"]
        )
        self.responses = list(
            {
                row["response_id"]: row
                for row in read_input_records(folder, "responses")
            }.values()
        )
        sorted_responses = sorted(
            self.responses, key=lambda row: (row["fetched_at"], row["response_id"])
        )
        latest_responses = {
            (row["run_id"], row["request_url"]): row for row in sorted_responses
        }
        self.fetched = {
            request: row
            for request, row in latest_responses.items()
            if plain.succeeded(row)
        }
        self.lists = defaultdict(list)
        for line in sorted(
            read_input_records(folder, "url_lines"),
            key=lambda row: (row["from_file"], row["line_id"]),
        ):
            text = (line["raw_line"] or "").strip()
            if not line["from_file"] or text[:1] not in ("", "#"):
                self.lists[line["list_id"]].append(text)

    def _body(self, run: dict, url: str) -> str | None:
        return self.fetched.get((run["run_id"], url), {}).get("body")

    def sitemaps(self, run: dict) -> list[str]:
        index = (
            self._body(run, f"https://{run['shop_host']}/sitemap.xml")
            if run["all_products"]
            else None
        )
        return (
            plain.extract_sitemap_locations(index, "sitemap", "/sitemap_products_")
            or []
        )

    def sitemap_urls(self, run: dict) -> list[str]:
        locations = [
            plain.extract_sitemap_locations(self._body(run, url), "url", "/products/")
            for url in self.sitemaps(run)
        ]
        urls = [
            plain.canonical(raw_url)
            for raw_urls in locations
            for raw_url in raw_urls or []
        ]
        return [] if None in locations or None in urls else list(dict.fromkeys(urls))

    def inputs(self, run: dict) -> list[str]:
        urls = (
            self.sitemap_urls(run)
            if run["all_products"]
            else list(map(plain.canonical, self.lists[run["list_id"]]))
        )
        unique_urls = {}
        for url in [] if None in urls else urls:
            unique_urls.setdefault(url.rstrip("/"), url)
        return list(unique_urls.values())

    def units(self, run: dict) -> list[dict]:
        units = {}
        for input_pos, url in enumerate(self.inputs(run), 1):
            input_key = {"run_id": run["run_id"], "input_pos": input_pos}
            match self._expand(run, url):
                case str() as reason:
                    units[input_pos] = input_key | {
                        "link_pos": 0,
                        "url": url,
                        "stage": "discover",
                        "reason": reason,
                    }
                case links:
                    for link_pos, link in links:
                        unit = input_key | {
                            "link_pos": link_pos,
                            "url": link,
                            "stage": "extract",
                        }
                        units.setdefault(
                            link.rstrip("/"), unit | self._resolve(run, link)
                        )
        stopped = False
        for unit in units.values():
            unit["outcome"] = (
                "skipped" if stopped else "error" if unit["reason"] else "ok"
            )
            stopped = run["stop_on_error"] and unit["outcome"] != "ok"
        return list(units.values())

    def _expand(self, run: dict, url: str) -> list[tuple[int, str]] | str:
        if plain.is_product(url):
            return [(0, url)]
        if (run["run_id"], url) not in self.fetched:
            return "fetch_failed"
        links = plain.extract_product_links(self._body(run, url), url, run["shop_host"])
        return links if isinstance(links, str) else list(enumerate(links, 1))

    def _resolve(self, run: dict, url: str) -> dict:
        failure = plain.EMPTY_PRODUCT | {"read_from": None, "captured_at": None}
        if not plain.is_product(url):
            return failure | {"reason": "not_product"}
        for source, request_url, parse in (
            ("json", url + ".js", plain.read_json),
            ("jsonld", url, plain.read_page),
        ):
            response = self.fetched.get((run["run_id"], request_url))
            parsed = (
                parse(response["body"], request_url)
                if response
                else {"outcome": "fetch_failed"}
            )
            if parsed["outcome"] == "ok":
                captured_at = response["fetched_at"].replace(microsecond=0)
                return parsed | {
                    "read_from": source,
                    "reason": None,
                    "captured_at": captured_at,
                }
            if parsed["outcome"] == "error":
                return failure | {"reason": "bad_json"}
        return failure | {"reason": parsed["outcome"]}

    def kept(self, run: dict) -> list[dict]:
        by_name = {}
        for unit in self.units(run):
            if unit["outcome"] == "ok":
                by_name.setdefault(
                    plain.normalize_name(unit["name"]),
                    unit | {"source_url": unit["url"]},
                )
        return list(by_name.values())

    def outcome(self, run: dict) -> dict:
        units = self.units(run)
        capture_count = len(self.kept(run))
        succeeded, failed, skipped = (
            [u for u in units if u["outcome"] == status]
            for status in ("ok", "error", "skipped")
        )
        stop_stage = failed[0]["stage"] if failed and run["stop_on_error"] else None
        return {
            "run_id": run["run_id"],
            "status": (
                "no_input"
                if not self.inputs(run)
                else "stopped" if stop_stage else "completed"
            ),
            "capture_count": capture_count,
            "name_duplicates": len(succeeded) - capture_count,
            "error_count": len(failed),
            "skipped_count": len(skipped),
            "first_error_url": failed[0]["url"] if failed else None,
            "report_made": run["all_products"]
            and capture_count > 0
            and stop_stage != "discover",
        }


class ReferenceStore:
    """Applies snapshots sequentially to build the expected catalog, new captures and alerts."""

    def __init__(self, folder: str, snapshots: list[dict]):
        self.products = {
            row["url"]: row for row in read_input_records(folder, "products")
        }
        history = read_input_records(folder, "captures")
        self._histories = defaultdict(list)
        for capture in history:
            self._histories[capture["product_id"]].append(capture)
        self._last_product_id = max(
            (row["id"] for row in self.products.values()), default=0
        )
        self.added, self.alerts = [], []
        for capture_id, snapshot in enumerate(
            snapshots, 1 + max((row["id"] for row in history), default=0)
        ):
            capture = snapshot | {"id": capture_id, "product_id": self._merge(snapshot)}
            self._compare(capture)
            self._histories[capture["product_id"]].append(capture)
            self.added.append(capture)

    def _merge(self, snapshot: dict) -> int:
        if snapshot["url"] not in self.products:
            self._last_product_id += 1
            self.products[snapshot["url"]] = {
                "id": self._last_product_id,
                "last_seen_at": snapshot["captured_at"],
            }
        product = self.products[snapshot["url"]]
        if snapshot["captured_at"] >= product["last_seen_at"]:
            product |= {
                key: snapshot[key] for key in ("url", "handle", "name", "currency")
            }
            product |= {
                f"last_{key}": snapshot[key] for key in ("price_cents", "available")
            }
            product["last_seen_at"] = snapshot["captured_at"]
        return product["id"]

    def _compare(self, new: dict) -> None:
        old = max(
            self._histories[new["product_id"]],
            key=lambda row: (row["captured_at"], row["id"]),
            default=new,
        )
        is_price_drop = new["price_cents"] < old["price_cents"]
        price_alert = (
            ("price_drop", "Bajada de precio")
            if is_price_drop
            else ("price_increase", "Subida de precio")
        )
        for field, (alert_type, headline), formatter in (
            ("price_cents", price_alert, lambda cents: f"€{cents / 100:.2f}"),
            (
                "available",
                ("availability_change", "Cambio de stock"),
                {True: "disponible", False: "agotado"}.get,
            ),
        ):
            if old[field] != new[field]:
                self.alerts.append(
                    {
                        "id": len(self.alerts) + 1,
                        "capture_id": new["id"],
                        "product_id": new["product_id"],
                        "run_id": new["run_id"],
                        "created_at": new["captured_at"],
                        "alert_type": alert_type,
                        "old_value": str(old[field]),
                        "new_value": str(new[field]),
                        "message": f"{headline} para {new['name']}: {formatter(old[field])} -> {formatter(new[field])}",
                    }
                )


def reference_periodic_log(folder: str) -> list[tuple]:
    """Return the expected periodic scrape log as (run ID, line number, iteration, kind, URL, text) tuples."""
    scraper = ReferenceScraper(folder)
    iterations = Counter()
    log = []
    store = ReferenceStore(
        folder, [unit for run in scraper.runs for unit in scraper.kept(run)]
    )
    captures = {
        (row["run_id"], row["input_pos"], row["link_pos"]): row for row in store.added
    }
    for run in filter(scraper.inputs, scraper.runs):
        series_key, start = (
            run["shop_host"],
            run["all_products"],
            run["list_id"],
        ), run["started_at"]
        iterations[series_key] += 1
        lines = [
            (
                "start",
                None,
                f"--- Captura {iterations[series_key]} | {start.isoformat(timespec='seconds')} ---",
            )
        ]
        for unit in scraper.units(run):
            url, reason = unit["url"], unit["reason"]
            if capture := captures.get(
                (run["run_id"], unit["input_pos"], unit["link_pos"])
            ):
                state = f"€{unit['price_cents'] / 100:.2f} | {'disponible' if unit['available'] else 'agotado'}"
                lines.append(("ok", url, f"[OK] {unit['name']} | {state} | {url}"))
                capture_alerts = (
                    alert
                    for alert in store.alerts
                    if alert["capture_id"] == capture["id"]
                )
                lines += [
                    ("alert", url, f"  [ALERTA] {alert['message']}")
                    for alert in capture_alerts
                ]
            elif unit["outcome"] == "error":
                prefix = (
                    "Conexión fallida en "
                    if reason == "fetch_failed"
                    else "No se pudo procesar "
                )
                lines.append(
                    (
                        "error",
                        url,
                        f"[ERROR] {prefix * (unit['stage'] == 'extract')}{url}: {reason}",
                    )
                )
        if scraper.outcome(run)["report_made"]:
            lines.append(
                ("report", None, f"[REPORTE-RUN] scrape_run_{start:%Y%m%d_%H%M%S}")
            )
        log += [
            (run["run_id"], line_no, iterations[series_key], *line)
            for line_no, line in enumerate(lines)
        ]
    return log
