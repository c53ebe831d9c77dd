"""Small input tables that exercise edge cases. All shops, names and documents are synthetic.

Values are sampled from short lists, so ties, duplicates and boundary values are common. The data is skewed: one
product, run, list and shop each account for about a third of their table.
"""

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq

from shelfwatch.sources.schemas import INPUT_TABLES
from shelfwatch.sources.tables import table_path
from tests.support import create_arrow_table, timestamp_at

HOSTS = [
    "shop.example",
    "shop.example",
    "www.shop.example",
    "Shop.Example:443",
    "other.example",
    "third.example",
]
NAMES = [
    *(
        "",
        " ",
        "¡¿?!",
        "ab",
        "Z",
        "_z",
        "100% a_b \\ c",
        "línea\nnueva",
        "湯のみ 🌵",
        "2½ m²",
    ),
    *(
        "Straße  Tee",
        "STRASSE\ttee",
        "Caña",
        "Can\N{COMBINING TILDE}a",
        "CAÑA",
        "ΟΔΟΣ",
        "οδος",
    ),
    *("Gorra\N{NO-BREAK SPACE}Negro", "gorra negro"),
    *(
        f"Lámpara de mesa grande {suffix}"
        for suffix in ("", "1", "12", "negro", "negra")
    ),
    *(f"Taza {number}" for number in range(25)),
]
PRICES = [-5, 0, 1, 99, 100, 1000, 1000, 1000, 1001, 2500, 9999, 10000, 123450]
CURRENCIES = ["EUR"] * 6 + ["eur", "USD"]
TIME_GAPS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(minutes=30),
    timedelta(hours=1, microseconds=1),
]
EDGE_CASE_TEXTS = ["", " ", "0", " 12 ", "29.95", "1.234,56"]
EDGE_CASE_VALUES = [
    None,
    True,
    False,
    0,
    0.0,
    7,
    29.95,
    -2.5,
    *EDGE_CASE_TEXTS,
    [],
    [1],
    {},
    {"a": 1},
]
SEARCH_TERMS = [
    None,
    "",
    " ",
    "%",
    "_",
    "\\",
    "a_b",
    "NEGR",
    "CAÑA",
    "l%a_nueva",
    "_🌵",
    "z",
    "z",
    ".*",
    "/P1",
]
FILE_TEXTS = [
    None,
    "",
    "a\r\n#b\r c \x0bd\x1ce\x85\n\nf\N{LINE SEPARATOR}g",
    "\N{BYTE ORDER MARK}#x\n",
    "a",
    "a",
]
SITEMAP_NAMESPACE = "http://www.sitemaps.example/schemas/sitemap/0.9"


def write_tables(folder, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to a folder. Tables missing from ``tables`` are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    urls = sorted({rng.product_url() for _ in range(150)})
    scrape_runs = [
        (1, "shop.example", timestamp_at(days=91), False, False, 1),
        *map(rng.scrape_run, range(2, 30)),
    ]
    unlisted_run = (99, "shop.example", timestamp_at(days=92))
    prices = [None, "12 €", *map(json.dumps, EDGE_CASE_VALUES)]
    return {
        "products": [
            rng.product(number, url)
            for number, url in enumerate(rng.sample(urls, 60), 1)
            if number != 9
        ],
        "captures": [rng.capture(3 * number, urls) for number in range(1, 1200)],
        "scrape_runs": scrape_runs,
        "url_lines": rng.url_lines(),
        "responses": rng.with_copies(rng.responses([*scrape_runs, unlisted_run])),
        "snapshot_runs": [
            (run, rng.choice(HOSTS), timestamp_at(days=rng.randrange(4)))
            for run in range(1, 16)
            if run != 5
        ],
        "snapshots": rng.with_copies(
            [rng.snapshot(number, urls) for number in range(400)]
        ),
        "offers": rng.with_copies(
            [
                (number, urls[0], text, None, timestamp_at())
                for number, text in enumerate(prices)
            ]
        ),
        "url_files": [
            (number, "same.txt", text) for number, text in enumerate(FILE_TEXTS)
        ],
        "report_terms": list(enumerate(SEARCH_TERMS)),
        "exchange_rates": [rng.exchange_rate(number) for number in range(90)],
    }


class _RandomDataGenerator(random.Random):
    def product(self, product_id: int, url: str) -> tuple:
        handle, name = self.choices(NAMES, k=2)
        return (
            product_id,
            url,
            handle,
            name,
            self.choice(CURRENCIES),
            *self.state(),
            self.instant(),
        )

    def capture(self, capture_id: int, urls: list[str]) -> tuple:
        source_url = self.choice([*urls, "no host"])
        return (
            capture_id,
            self.skewed(70),
            self.instant(),
            *self.state(),
            self.choice(CURRENCIES),
            source_url,
        )

    def exchange_rate(self, rate_id: int) -> tuple:
        rate = self.choice(
            [None, 0.0, -1.0, float("nan"), float("inf"), 0.5, 1.25, 160.0]
        )
        return (
            rate_id,
            self.choice(["USD", "usd", "USD ", "EUR"]),
            timestamp_at(days=self.randrange(30, 100, 7)).date(),
            rate,
        )

    def scrape_run(self, run_id: int) -> tuple:
        shop_host = self.choice(["shop.example", "other.example"])
        list_id = self.choice([*range(9), None])
        return (
            run_id,
            shop_host,
            timestamp_at(days=91, hours=run_id // 2),
            run_id % 3 == 0,
            run_id % 4 == 0,
            list_id,
        )

    def snapshot(self, snapshot_id: int, urls: list[str]) -> tuple:
        url, (handle, name) = urls[self.skewed(len(urls) - 1)], self.choices(NAMES, k=2)
        (price, available), currency = self.state(), self.choice(CURRENCIES)
        return (
            snapshot_id,
            self.skewed(12),
            url,
            handle,
            name,
            price,
            currency,
            available,
            url + "?v=1",
            self.instant(),
        )

    def skewed(self, max_value: int) -> int:
        return (
            1 if self.random() < 1 / 3 else self.randint(1, self.randint(1, max_value))
        )

    def instant(self):
        return timestamp_at(days=self.randrange(0, 92)) + self.choice(TIME_GAPS)

    def state(self) -> tuple[int, bool]:
        return self.choice(PRICES), self.random() < 0.7

    def product_url(self) -> str:
        return f"{self.choice(['http', 'https', 'https'])}://{self.choice(HOSTS)}/products/p{self.randrange(20)}"

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 30
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def spelling(self, origin: str) -> str:
        prefix = self.choice(["", "", "/es", "/collections/c1", "/"])
        suffix = self.choice(["", "", "/", "?a=1&b=/products/", "#top", ";v=1"])
        return f"{origin}{prefix}/products/p{self.randrange(20)}{suffix}"

    def url_lines(self) -> list[tuple]:
        lines = [
            (6, True, "shop.example/products/p1"),
            (7, False, None),
            (8, True, " # only a comment"),
        ]
        for _ in range(120):
            origin = self.choice(
                [
                    "https://shop.example",
                    "HTTPS://shop.example",
                    "https://other.example",
                ]
            )
            listing_url = origin + self.choice(
                ["", "/", *(f"/collections/c{number}" for number in range(5))]
            )
            text = self.choice(
                [
                    self.spelling(origin),
                    f"\t{self.spelling(origin)}\N{NO-BREAK SPACE}",
                    listing_url,
                ]
            )
            lines.append((self.skewed(7), self.random() < 0.7, text))
        lines += [(self.skewed(7), True, text) for text in (None, "", "# note")]
        return [
            (number, *line)
            for number, line in enumerate(self.sample(lines, len(lines)))
        ]

    def responses(self, runs: list[tuple]) -> list[tuple]:
        rows = []
        for run_id, shop_host, started_at, *_ in runs:
            origin = f"https://{shop_host}"
            builders = {"": self.listing, "/sitemap.xml": self.index}
            builders |= {f"/collections/c{number}": self.listing for number in range(5)}
            builders |= {
                f"/sitemap_products_{number}.xml?a=1&b=2": self.url_set
                for number in range(2)
            }
            for number in range(20):
                builders |= {
                    f"/products/p{number}.js": self.product_json,
                    f"/products/p{number}": self.product_page,
                }
            for path, build_body in builders.items():
                for _ in range(self.choices([0, 1, 2], [1, 30, 6])[0]):
                    status = self.choices(
                        [200, 304, 404, 429, 599, None], [60, 1, 1, 1, 1, 1]
                    )[0]
                    body = self.choices(
                        [
                            content := build_body(origin),
                            content[: len(content) // 2],
                            None,
                        ],
                        [50, 1, 1],
                    )[0]
                    rows.append(
                        (
                            len(rows),
                            run_id,
                            origin + path,
                            status,
                            body,
                            started_at + self.choice(TIME_GAPS),
                        )
                    )
        return rows

    def index(self, origin: str) -> str:
        names = self.choices(["products_0", "products_1", "pages_1"], k=3)
        entries = "".join(
            f"<sitemap><loc> {origin}/sitemap_{name}.xml?a=1&amp;b=2 </loc></sitemap>"
            for name in names
        )
        return f'<sitemapindex xmlns="{SITEMAP_NAMESPACE}">{entries}</sitemapindex>'

    def url_set(self, origin: str) -> str:
        urls = [
            self.choices([self.spelling(origin), origin, "/products/p1"], [150, 10, 1])[
                0
            ]
            for _ in range(12)
        ]
        entries = "".join(
            f"<s:url><loc>/products/x</loc><s:loc><![CDATA[{url}]]></s:loc></s:url>"
            for url in urls
        )
        return f'<s:urlset xmlns:s="{SITEMAP_NAMESPACE}">{entries}</s:urlset>'

    def listing(self, origin: str) -> str:
        origins = [
            "",
            "..",
            origin,
            origin[6:],
            f"{origin}:443",
            origin.replace("//", "//not"),
            "ftp" + origin[5:],
        ]
        hrefs = [
            self.spelling(prefix)
            for prefix in self.choices(
                origins, [30, 5, 5, 5, 5, 2, 1], k=self.randrange(6)
            )
        ]
        hrefs += self.sample(
            [
                "/",
                "c1",
                "/collections/c2/",
                "/collections/c3",
                "/search?q=/products/",
                "mailto:a",
            ],
            2,
        )
        templates = [
            '<a href="{}">',
            "<A title='a > b' HREF='{}'>",
            "<a href={}>",
            '<!-- <a href="{}"> -->',
        ]
        return "".join(
            self.choice(templates).format(href.replace("&", "&amp;")) + "x</a>"
            for href in hrefs
        )

    def loose(self, **fields) -> dict:
        """Return ``fields`` with some entries randomly dropped or replaced by edge-case values."""
        return {
            key: self.choice(EDGE_CASE_VALUES) if self.random() < 0.1 else value
            for key, value in fields.items()
            if self.random() < 0.9
        }

    def product_json(self, origin: str) -> str:
        price, available = self.state()
        variants = [
            self.loose(price=self.choice(PRICES), available=self.random() < 0.6)
            for _ in range(3)
        ]
        fields = self.loose(
            title=self.choice(NAMES),
            handle="h",
            price=price,
            currency="USD",
            available=available,
            variants=variants,
        )
        return json.dumps(
            fields if self.random() < 0.97 else self.choice(EDGE_CASE_VALUES)
        )

    def product_page(self, origin: str) -> str:
        availability = self.choice(
            ["https://schema.example/InStock", "INSTOCK", "PreOrder"]
        )
        offers = self.loose(
            price=self.choice(["10,00 €", "25"]),
            priceCurrency="USD",
            availability=availability,
        )
        product = self.loose(
            **{"@type": "Product"}, name=self.choice(NAMES), offers=offers
        )
        blocks = self.sample(["{", json.dumps([product]), json.dumps(product)], 3)
        scripts = "".join(
            f'<script type="application/ld+json">{block}</script>' for block in blocks
        )
        return scripts + self.listing(origin)
