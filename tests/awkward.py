"""Small synthetic input tables that cover as many edge cases as their key constraints allow.

Values come from low-cardinality sets and timestamps from a coarse grid, so ties, boundary values, nulls
and duplicates are common. Most sets are skewed: their first value appears in about half of the rows.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from offerloom.schemas import TABLE_SCHEMAS
from tests.helpers import to_arrow_table

CUT = datetime(2026, 4, 13, tzinfo=UTC)

USERS = ["default_user", "ann", "bob", "Ann", "", " ", None, "cy", "di", "😀", "～"]
RETAILERS = [
    "Sahlora",
    "sahlora",
    "Sahlora ",
    "Q.VOLT",
    "Qvolt",
    "Épicerie",
    "",
    None,
    "Qvolt via Sahlora",
]
CATEGORIES = ["air_fryer", "smart_TV", "deep fryer", "_écran__4k_", "", "*", None]
DISCOUNTS = [
    "20%",
    "20",
    "19%",
    "40%",
    "39",
    "50%",
    "0%",
    "100%",
    "999",
    "1000%",
    "-30%",
    "20%\n",
    "٢٠%",
    "N/A",
    "",
    None,
]
PRICES = [
    100.0,
    100.0,
    80.0,
    90.0,
    1000.0,
    1000.01,
    10.0,
    9.99,
    1.005,
    0.125,
    2.675,
    0.0,
    -5.0,
    None,
]
DISPLAYED_PRICES = [
    *(
        "EGP 1,450.00",
        "1.450,50",
        "1,450",
        "2 450",
        "2 4500",
        "L.E. 700",
        "١٢٩٩",
        "۱,۲۹۹.۵",
        "१२३",
        "300 - 400",
    ),
    *(
        "-15",
        "100",
        "71",
        "5.",
        ".5",
        "1,2,3",
        "\xa0999\n",
        "Sold out.",
        "N/A",
        "n/a",
        " ",
        "",
        None,
    ),
]
EVENT_TIMES = [
    *(
        "2026-04-12T23:59:59.999999",
        "2026-04-13T00:00:00Z",
        "2026-04-13T05:30:00.5+05:30",
        "2025-03-09T02:30:00",
    ),
    *(
        "2026-02-30T00:00:00",
        "2026-04-12T24:00:00",
        "2026-04-12T23:59:60",
        "2026-04-12T10:00:00.1234567",
    ),
    *(
        "2026-04-12 10:00:00",
        " 2026-04-12T10:00:00",
        "2026-04-12T10:00:00\n",
        "2026-04-12",
        "1774000000",
        "",
        None,
    ),
]
WORDS = [
    "Air",
    "Fryer",
    "Zeta",
    "5L",
    "XL",
    "Crème",
    "قلاية",
    "Gold",
    "100%",
    "AB123",
    "pro",
    "max",
    "mini",
]
URLS = [f"https://shop.example/{number}" for number in range(40)] + [
    "https://shop.example/😀",
    "",
    None,
]
DEAL_IDS = [f"d{number}" for number in range(400)]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    for name, rows in generate_edge_case_rows(seed).items():
        pq.write_table(
            to_arrow_table(rows, TABLE_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    gen = _RandomRowGenerator(seed)
    snapshot = [gen.snapshot_row(deal_id) for deal_id in DEAL_IDS[:380]]
    return {
        "retailer_profiles": PROFILES,
        "scrape_runs": [gen.run(run_id) for run_id in range(10)],
        "listing_pages": [gen.page(page_id) for page_id in range(120)],
        "raw_offers": [gen.offer(offer_id) for offer_id in range(300)],
        "deal_topic": gen.redelivered(
            [record for partition in range(3) for record in gen.partition(partition)]
        ),
        "deals": [
            gen.stored(row)
            for row in [*snapshot[20:], *map(gen.snapshot_row, DEAL_IDS[380:])]
        ],
        "snapshot_files": [gen.snapshot_file(index) for index in range(40)],
        "snapshot_deals": snapshot,
        "shoppers": [
            gen.shopper(user)
            for user in [*USERS, *(f"new{n}" for n in range(30))]
            if user is not None
        ],
        "deal_events": gen.redelivered(
            [gen.event(event_id) for event_id in range(1_200)]
        ),
        "search_requests": gen.redelivered(
            [gen.request(request_id) for request_id in range(200)]
        ),
        "recommended_deals": [gen.recommendation(index) for index in range(300)],
    }


def profile(retailer: str, run_order: int, **overrides) -> dict:
    return {
        "retailer": retailer,
        "run_order": run_order,
        "extract_mode": "cascade",
        "search_prefix": f"https://{run_order}.example/?q=",
        "space_as": "+",
        "base_key": retailer.lower(),
        "key_rank": 10 - run_order,
        "base_url": f"https://{run_order}.example",
        "button_label": retailer,
        "card_selectors": ['div.card, [data-kind="card"]', "ul .tile"],
        "title_selectors": ["h3", ".name", 'a[href*="product"]', ".never"],
        "price_selectors": [".price", "[data-kind*=cost]"],
        "old_price_selectors": [],
        "link_selectors": ["a", '[href*="product"]'],
        "card_cap": 4,
        "offer_cap": 2,
    } | overrides


PROFILES = [
    profile("Sahlora", 2),
    profile("Épicerie", 3, button_label=None, space_as="%20", offer_cap=0),
    profile(
        "Q.VOLT",
        1,
        extract_mode="document_order",
        base_key="qvolt",
        button_label="Qvolt",
        title_selectors=["a.name", "h3 a", "main h3"],
        price_selectors=["span.price", "[data-kind*=cost]"],
        old_price_selectors=[".old span.price", "del"],
        link_selectors=[],
        offer_cap=None,
    ),
]

_CARD_TAGS = [
    '<div class="card">',
    "<DIV Class='big\ncard'>",
    "<div data-kind=card>",
    '<div class="tile">',
    '<div class="Card">',
]
_CARD_PARTS = [
    "<h3>Air Fryer&nbsp;5L</h3>",
    "<H3>New</H3>",
    "<h3> </h3>",
    "<h3><a href=/p/1>Fan</a></h3>",
    "<h3>1 < 2 &amp 3</h3>",
    '<a class="name" href="/product/2?a=1&amp;b=2&c=3">Air <b>Fryer</b> <!-- x --> XL</a>',
    '<a class="name">TV</a>',
    '<p class="name">Open paragraph',
    f'<span class="name">{"long 😀 " * 40}</span>',
    '<a href="">',
    "</p>",
    "<br/>",
    '<a href="http://far.example/product"><img alt="1 > 0"></a>',
    f'<a href="{"x" * 600}"></a>',
    '<i class="price"/>',
    '<span class="price">EGP 1,299.00</span>',
    '<span class="price">N/A</span>',
    '<span class="price">Sold out.</span>',
    '<b data-kind="low-cost">٧١ <script>var p="<b>9</b>"</script>جنيه</b>',
    '<span class="price">71</span>',
    "<del>100</del>",
    '<s class="old"><span class="price">2 000</span></s>',
]
# Intentionally malformed test payloads.
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b"{}",
    b"\xff\xfe",
    b'{"deal_id": "\xff"}',
    b'{"deal_id": "d1", "price":',
    b'[{"deal_id": "d1"}]',
    b'{"deal_id": "d1"} {"deal_id": "d2"}',
    b"{'deal_id': 'd1'}",
    b'{"Deal_ID": "d1"}',
]


class _RandomRowGenerator(random.Random):
    def skewed(self, values):
        return values[0] if self.random() < 0.4 else self.choice(values)

    def time(self) -> datetime:
        days = self.skewed([0, -1, 1, -2, 7, -7, -14, -30, -31])
        return CUT + timedelta(
            days=days,
            minutes=30 * self.randint(-3, 3),
            microseconds=self.choice([0, 0, 0, 1]),
        )

    def name(self) -> str | None:
        if self.random() < 0.1:
            return self.choice([None, "", "!?"])
        tokens = self.sample(WORDS[:7], self.randint(1, 7)) + self.sample(
            WORDS, self.randint(0, 3)
        )
        return self.choice([" ", ", ", " - "]).join(tokens)

    def redelivered(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows
            + self.sample(rows, len(rows) // 10)
            + [rows[len(rows) // 2]] * (len(rows) // 2)
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def run(self, run_id: int) -> dict:
        query = self.choice([None, "", " air  fryer ", "tv & stand", "قلاية هوائية"])
        return {
            "run_id": run_id,
            "user_id": self.choice(USERS),
            "product_query": query,
            "started_at": self.time(),
        }

    def page(self, page_id: int) -> dict:
        cards = "".join(
            self.choice(_CARD_TAGS)
            + "".join(self.sample(_CARD_PARTS, 7))
            + self.skewed(["</div>", "</DIV >", ""])
            for _ in range(self.choice([0, 1, 3, 8]))
        )
        html = f'<!DOCTYPE html><style>a{{}}</style><!-- <div class="card"> --><main><ul>{cards}</ul></main>\r\n'
        return {
            "page_id": page_id,
            "run_id": self.skewed(range(12)),
            "retailer": self.choice(
                [
                    "Sahlora",
                    "Sahlora",
                    "Q.VOLT",
                    "Q.VOLT",
                    "Épicerie",
                    "sahlora",
                    "_a/b: 5%+",
                ]
            ),
            "http_status": self.choice([200, 200, 200, 200, 399, 400, None]),
            "fetched_at": self.time(),
            "html": self.choice(
                [html] * 8 + [html[: self.randrange(len(html))], "", None]
            ),
        }

    def offer(self, offer_id: int) -> dict:
        return {
            "offer_id": offer_id,
            "run_id": self.skewed(range(12)),
            "retailer": self.skewed(RETAILERS),
            "item": self.choice(
                [
                    self.name(),
                    " TV\xa0",
                    " ",
                    'a "b" \\ \t\x01\x7f',
                    "😀" * 250,
                    "x" * 900,
                ]
            ),
            "price": self.choice(DISPLAYED_PRICES),
            "original_price": self.choice(DISPLAYED_PRICES),
            "url": self.choice(
                [
                    "/p/1",
                    "p/1",
                    "//host/x",
                    "HTTP://x",
                    "http://x",
                    "/" + "é" * 600,
                    "",
                    None,
                ]
            ),
            "discount": self.choice(DISCOUNTS),
            "scraped_at": self.time(),
        }

    def partition(self, partition: int) -> list[dict]:
        times = sorted(
            CUT + timedelta(days=self.randint(15, 18), seconds=15 * self.randint(0, 5))
            for _ in range(120)
        )
        return [
            {
                "msg_offset": offset,
                "msg_partition": partition,
                "topic": "deals",
                "msg_time": time,
                "msg_key": self.choice([None, b"key", b"", b"\xff"]),
                "msg_value": (
                    self.choice(_MALFORMED_PAYLOADS)
                    if self.random() < 0.2
                    else self.payload()
                ),
            }
            for offset, time in zip(
                sorted(self.sample(range(100 * partition, 100 * partition + 140), 120)),
                times,
            )
        ]

    def payload(self) -> bytes:
        fields = {
            "deal_id": self.skewed([*DEAL_IDS[10:50], "", 7, None]),
            "user_id": self.skewed([*USERS, 12]),
            "item": self.choice([self.name(), True]),
            "retailer": self.skewed(RETAILERS),
            "price": self.choice([*PRICES, 64, "9.5", "NaN", [1]]),
            "discount": self.choice([*DISCOUNTS, 50, 20.0]),
            "timestamp": self.choice(EVENT_TIMES),
            "url": self.skewed(URLS),
            "sender": {"deal_id": "inner"},
        }
        return json.dumps(
            self.thinned(fields), ensure_ascii=self.random() < 0.5
        ).encode()

    def thinned(self, fields: dict) -> dict:
        return {name: value for name, value in fields.items() if self.random() < 0.95}

    def snapshot_row(self, deal_id: str) -> dict:
        return {
            "id": deal_id,
            "retailer": self.skewed(RETAILERS),
            "product_name": self.skewed(
                ["Zeta Air Fryer", self.name(), self.name(), self.name()]
            ),
            "price": self.choice(PRICES),
            "original_price": self.choice(PRICES),
            "discount_percentage": self.choice(DISCOUNTS),
            "product_url": self.skewed(URLS),
            "scraped_at": self.time().isoformat(),
            "currency": "EGP",
            "category": self.skewed(CATEGORIES),
        }

    def stored(self, snapshot: dict) -> dict:
        return {
            "deal_id": snapshot["id"],
            "user_id": self.skewed(USERS),
            "item": self.skewed(
                [snapshot["product_name"], snapshot["product_name"], "\xa0"]
            ),
            "retailer": self.skewed([snapshot["retailer"], snapshot["retailer"], None]),
            "price": self.skewed([snapshot["price"], snapshot["price"], 100.0]),
            "discount": snapshot["discount_percentage"],
            "url": self.skewed([snapshot["product_url"], snapshot["product_url"], ""]),
            "original_timestamp": self.choice(EVENT_TIMES),
            "processed_timestamp": self.time(),
        }

    def snapshot_file(self, index: int) -> dict:
        overrides = [
            {},
            {},
            {"price": "9"},
            {"discount_percentage": 25},
            {"id": 5, "stock": {"price": 1}},
        ]
        records = [
            self.thinned(self.snapshot_row("same") | self.choice(overrides))
            for _ in range(self.randint(0, 9))
        ]
        body = json.dumps(records, indent=self.choice([None, 2]))
        invalid = [
            None,
            "",
            body[:-1],
            body + "]",
            '{"id": "a"}',
            '[{"id": "a"}, null]',
            '[{"id": "a"}, 3]',
            "[[]]",
            "null",
        ]
        return {
            "file_path": f"f{index}",
            "written_at": CUT,
            "body": invalid[index] if index < len(invalid) else body,
        }

    def shopper(self, user_id: str) -> dict:
        return {
            "user_id": user_id,
            "full_name": "Made Up",
            "email": "made.up@mail.example",
            "saved_query": self.choice(
                [self.name(), self.name(), "air", "garden hose", " ".join(WORDS)]
            ),
            "preferred_categories": self.choice(
                [None, [], [None], self.choices([*CATEGORIES, "Air_Fryer"], k=3)]
            ),
            "max_price": self.choice(PRICES),
            "signed_up_at": CUT,
        }

    def event(self, event_id: int) -> dict:
        return {
            "event_id": event_id,
            "user_id": self.skewed(USERS),
            "deal_id": self.skewed([*DEAL_IDS[:120], "unknown", None]),
            "event_type": self.skewed(
                ["view", "click", "click", "purchase", "Click", "share", None]
            ),
            "event_time": self.time(),
            "received_at": self.time(),
        }

    def request(self, request_id: int) -> dict:
        name = self.name() or "air fryer • 20% off"
        return {
            "request_id": request_id,
            "user_id": self.skewed(USERS),
            "query_text": self.choice(
                [
                    name,
                    name[self.randint(0, 4) : self.randint(0, 12)],
                    "0% OFF",
                    "%",
                    "_",
                    "r",
                    None,
                ]
            ),
            "retailer": self.choice([None, "", self.choice(RETAILERS)]),
            "category": self.choice([None, "", self.choice(CATEGORIES)]),
            "requested_at": self.time(),
        }

    def recommendation(self, index: int) -> dict:
        return {
            "recommendation_id": f"r{index}",
            "user_id": self.skewed(USERS),
            "deal_id": self.skewed([*DEAL_IDS, "unknown", None]),
            "recommendation_score": self.choice([0.5, 0.5, 0.25, None]),
            "recommendation_timestamp": self.choice([self.time()] * 9 + [None]),
        }
