"""Check discovery, extraction and the end-to-end scrape job against the sequential Python reference tracker."""

from collections import defaultdict
from urllib.parse import urljoin

import pytest

from shelfwatch.queries import discovery, scraping
from tests import plain_documents as plain
from tests.plain_tracker import ReferenceScraper, ReferenceStore
from tests.support import assert_same_rows, collect_dicts, read_input_records


@pytest.fixture
def scraper(any_dir):
    return ReferenceScraper(any_dir)


@pytest.fixture
def expect(spark, any_dir):
    return lambda query, rows: assert_same_rows(
        collect_dicts(query(spark, any_dir)), list(rows)
    )


def test_list_product_sitemaps(scraper, expect):
    entries = (
        (run, pos, url)
        for run in scraper.runs
        for pos, url in enumerate(scraper.sitemaps(run), 1)
    )
    expect(
        discovery.list_product_sitemaps,
        (run | {"pos": pos, "sitemap_url": url} for run, pos, url in entries),
    )


def test_extract_sitemap_urls(scraper, expect):
    entries = (
        (run, pos, url)
        for run in scraper.runs
        for pos, url in enumerate(scraper.sitemap_urls(run), 1)
    )
    expect(
        discovery.extract_sitemap_urls,
        (run | {"pos": pos, "url": url} for run, pos, url in entries),
    )


def test_sitemap_coverage(scraper, expect, any_dir):
    products = read_input_records(any_dir, "products")
    rows = []
    for host, run in {
        run["shop_host"]: run for run in scraper.runs if scraper.sitemap_urls(run)
    }.items():
        sitemap_urls = set(scraper.sitemap_urls(run))
        product_id_by_url = {
            row["url"]: row["id"]
            for row in products
            if row["url"].split("/")[2] == host
        }
        for url in sitemap_urls | product_id_by_url.keys():
            coverage = (
                "untracked"
                if url not in product_id_by_url
                else "tracked" if url in sitemap_urls else "unlisted"
            )
            rows.append(
                run
                | {
                    "url": url,
                    "coverage": coverage,
                    "product_id": product_id_by_url.get(url),
                }
            )
    expect(discovery.sitemap_coverage, rows)


def test_gather_run_urls(scraper, expect):
    rows = (
        run | {"input_pos": pos, "url": url, "is_product": plain.is_product(url)}
        for run in scraper.runs
        for pos, url in enumerate(scraper.inputs(run), 1)
    )
    expect(discovery.gather_run_urls, rows)


def test_discover_product_links(scraper, expect):
    host_by_run_id = {run["run_id"]: run["shop_host"] for run in scraper.runs}
    rows = []
    for page in filter(plain.succeeded, scraper.responses):
        if (
            page["run_id"] in host_by_run_id
            and "/products/" not in page["request_url"]
            and ".xml" not in page["request_url"]
        ):
            links = plain.extract_product_links(
                page["body"], page["request_url"], host_by_run_id[page["run_id"]]
            )
            if isinstance(links, str):
                rows.append(page | {"link_pos": 0, "url": None, "reason": links})
            else:
                rows += [
                    page | {"link_pos": pos, "url": url, "reason": None}
                    for pos, url in enumerate(links, 1)
                ]
    expect(discovery.discover_product_links, rows)


def test_plan_product_requests(scraper, expect):
    units = (
        unit
        for run in scraper.runs
        for unit in scraper.units(run)
        if unit["stage"] == "extract"
    )
    rows = (
        unit
        | {"json_url": unit["url"] + ".js" if plain.is_product(unit["url"]) else None}
        for unit in units
    )
    expect(discovery.plan_product_requests, rows)


def test_page_click_depth(scraper, expect):
    links, rows = defaultdict(set), []
    for page in filter(plain.succeeded, scraper.responses):
        url = page["request_url"]
        if not url.endswith(".js") and ".xml" not in url:
            targets = filter(
                None,
                (
                    plain.canonical(urljoin(url, href))
                    for href in plain.PageParser(page["body"]).hrefs
                ),
            )
            links[page["run_id"], plain.canonical(url).rstrip("/")] |= {
                target.rstrip("/") for target in targets
            }
    for run in scraper.runs:
        home_url, depths, depth = f"https://{run['shop_host']}", {}, 0
        frontier = {home_url} if (run["run_id"], home_url) in links else set()
        while frontier:
            depths |= dict.fromkeys(frontier, depth)
            targets = {
                target
                for url in frontier
                for target in links.get((run["run_id"], url), ())
            } - depths.keys()
            frontier, depth = {
                url for url in targets if url.split("/")[2] == run["shop_host"]
            }, depth + 1
        rows += [
            run | {"url": url, "depth": depth, "is_product": "/products/" in url}
            for url, depth in depths.items()
        ]
    expect(discovery.page_click_depth, rows)


def test_resolve_products(scraper, expect):
    units = (unit for run in scraper.runs for unit in scraper.units(run))
    expect(
        scraping.resolve_products,
        (unit for unit in units if unit["stage"] == "extract"),
    )


def test_split_errors(scraper, expect):
    units = (unit for run in scraper.runs for unit in scraper.units(run))
    expect(
        scraping.split_errors,
        (
            unit | {"reason": None} if unit["outcome"] == "skipped" else unit
            for unit in units
        ),
    )


def test_ingest_runs(scraper, expect, any_dir):
    store = ReferenceStore(
        any_dir, [unit for run in scraper.runs for unit in scraper.kept(run)]
    )
    expect(scraping.ingest_runs, store.products.values())


def test_scrape_url_lists(scraper, expect, any_dir):
    store = ReferenceStore(
        any_dir,
        [
            unit
            for run in scraper.runs
            if not run["all_products"]
            for unit in scraper.kept(run)
        ],
    )
    expect(scraping.scrape_url_lists, store.added)


def test_scrape_run_outcomes(scraper, expect):
    expect(scraping.scrape_run_outcomes, map(scraper.outcome, scraper.runs))


def test_scrape_whole_shop(scraper, expect):
    def build_expected_report(run):
        snapshots = scraper.kept(run)
        highest_priced = min(
            snapshots, key=lambda row: (-row["price_cents"], row["captured_at"])
        )
        return run | {
            "report_name": f"scrape_run_{run['started_at']:%Y%m%d_%H%M%S}",
            "product_count": len(snapshots),
            "in_stock": sum(row["available"] for row in snapshots),
            "sold_out": sum(not row["available"] for row in snapshots),
            "mean_price_eur": sum(row["price_cents"] for row in snapshots)
            / len(snapshots)
            / 100,
            "top_name": highest_priced["name"],
            "top_price_eur": highest_priced["price_cents"] / 100,
        }

    expect(
        scraping.scrape_whole_shop,
        (
            build_expected_report(run)
            for run in scraper.runs
            if scraper.outcome(run)["report_made"]
        ),
    )
