"""Generate a small site dataset with ties, boundary timestamps, duplicates, nulls and hot keys.

All names, addresses and malformed strings in this module are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.building import (
    make_campaign,
    make_detail_page,
    error_page,
    make_member,
    make_metric,
    numbered,
    page,
    make_pulled_event,
)

EMAILS = [
    *(
        f"{name}@x.example"
        for name in (
            "ann",
            "Ann",
            "anne",
            "ane",
            "nan",
            "zoë",
            "ZOË",
            "zoe",
            "zo😀",
            "a,b",
            'q"t',
        )
    ),
    *(
        f"member{number}@{domain}.example"
        for number in (1, 2, 12, 21, 345)
        for domain in ("x", "sub.y")
    ),
    *(" ann@x.example ", "two@at@x.example ", "@", "no-at", "NULL", "", None),
]
NAMES = [
    "Ann",
    " Ann",
    "Ann ",
    "Ann B",
    "Ann\t",
    "B",
    " B",
    " ",
    "\tC",
    'Lee, "Jr"',
    "a\nb",
    "ミ",
    "NULL",
    "",
    None,
]
LOGIN_NAMES = [
    "ann",
    "Ann ",
    "an",
    "anm",
    "nan",
    "zoë",
    "zo",
    "a",
    "b",
    "a\r\nb",
    " ",
    *EMAILS,
]
IP_ADDRESSES = [
    "10.0.0.1",
    "10.0.0.1 ",
    "",
    None,
    *(f"10.1.0.{number}" for number in range(150)),
]
SUBSCRIPTION_STATUSES = [
    "wc-active",
    "wc-on-hold",
    "wc-pending-cancel",
    "wc-pending",
    "WC-ACTIVE",
    "NULL",
    "",
    None,
]
CAMPAIGN_NAMES = [
    "Newsletter 1",
    "Newsletter 10",
    "Newsletter 2",
    "Guest Newsletter",
    "newsletter",
    "Offer",
    "",
    None,
]
SEND_TIMES = [
    *(
        "2025-06-10T14:00:00Z",
        "2025-06-10T09:00:00-05:00",
        "2025-06-10T14:00:00.750Z",
        "2025-06-03 14:00",
    ),
    *(
        "2025-06-01",
        "2025-03-09T02:30:00+00:00",
        "2025-02-30T00:00:00Z",
        "2025-06-10T25:00:00Z",
        "2025",
        "",
        None,
    ),
]
EVENT_TIMES = [
    *(
        "2025-06-02T07:42:18Z",
        "2025-06-02T23:45:48.25-04:00",
        "2025-03-09T02:30:00+00:00",
        "2025-01-01T00:10:00+05:30",
    ),
    *(
        "2025-06-02T07:42:18",
        "2025-06-02 07:42:18Z",
        "2025-02-30T00:00:00Z",
        "0000-00-00T00:00:00Z",
        "",
        None,
    ),
]

# Cutoff timestamps from the jobs' default parameters, and offsets that fall on or next to other boundaries.
BASE_TIMESTAMPS = [
    *(
        datetime(2023, 1, 1),
        datetime(2024, 12, 30),
        datetime(2025, 1, 1),
        datetime(2025, 1, 6),
        datetime(2025, 4, 1),
    ),
    *(
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 6, 9, 14),
        datetime(2025, 6, 10, 14),
        datetime(2025, 6, 13, 14),
    ),
    *(datetime(2025, 7, 1) - timedelta(days) for days in (0, 7, 30, 42, 60, 90)),
]
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, -1e-6, 1e-6, 300, 300.000001, 600, 900, 1800, 3600.000001)
]


class _RandomDataGenerator(random.Random):
    def hot(self, hot_value, other_values):
        return hot_value if self.random() < 0.35 else self.choice(other_values)

    def user(self):
        return self.hot(1, [None, 0, -3, 2**40, *range(2, 45)])

    def time(self, null_rate=0.04):
        return (
            None
            if self.random() < null_rate
            else self.choice(BASE_TIMESTAMPS) + self.choice(TIME_OFFSETS)
        )

    def id_text(self, number):
        variants = [
            f" {number} ",
            f"00{number}",
            f"{number}abc",
            f"{number}\n",
            f"+{number}",
            "9" * 20,
            " ",
            "",
            None,
        ]
        return self.choice(variants) if self.random() < 0.2 else str(number)

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows


def generate_messy_tables(seed: int) -> dict[str, list]:
    rng = _RandomDataGenerator(seed)
    tables = (
        _generate_account_tables(rng)
        | _generate_shop_tables(rng)
        | _generate_activity_tables(rng)
        | _catalog(rng)
        | _generate_feed_pages(rng)
        | _generate_email_events(rng)
    )
    _add_inactive_members(tables)
    return tables | _generate_reviewed_tables(rng)


def _generate_reviewed_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    attempts = _generate_activity_tables(rng)["login_log"]
    outcomes = ["takeover", "false_alarm", "open", None]
    verdicts = ["person", "scanner", "unsure", None]
    cases = [
        (user, ip, time, rng.choice(outcomes))
        for _, user, _, time, _, ip in rng.sample(attempts, 150)
    ]
    reviews = [
        (_random_profile_id(rng), rng.time(), rng.choice(verdicts)) for _ in range(60)
    ]
    return {
        "app_logins": attempts,
        "security_cases": numbered(*rng.with_copies(cases)),
        "partner_events": _generate_email_events(rng)["email_events"],
        "profile_reviews": numbered(*rng.with_copies(reviews)),
    }


def _add_inactive_members(tables: dict[str, list]) -> None:
    """Add old subscribers and recipients whose only activity is at, just before or well after the inactivity cutoffs."""
    tables["posts"].append((9000, "shop_order", "wc-completed"))
    for user_id, offset in enumerate(
        [timedelta(0), timedelta(microseconds=-1), timedelta(days=90)], 9001
    ):
        now = datetime(2025, 7, 1) + offset
        email = f"quiet.{user_id}@z.example"
        tables["users"].append((user_id, email))
        tables["posts"].append(
            (user_id, "shop_subscription", "wc-active", "2024-01-01", 9000)
        )
        tables["post_meta"].append((user_id, user_id, "_customer_user", str(user_id)))
        tables["login_log"].append(
            (user_id, user_id, None, now - timedelta(days=60), 1)
        )
        tables["feed_pages"].append(
            page("list", "Q", [make_member(f"Q{user_id}", email)], user_id)
        )
        tables["email_events"].append(
            (f"Q{user_id}", "mc", f"Q{user_id}", now - timedelta(days=90))
        )


def _generate_account_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    user_ids = [-3, 2**40, *range(1, 40)]
    meta_keys = [
        "first_name",
        "first_name",
        "last_name",
        "last_name",
        "FIRST_NAME",
        "nickname",
        "billing_city",
        None,
    ]
    return {
        "users": [
            (
                user_id,
                rng.choice(EMAILS),
                rng.choice(LOGIN_NAMES[:3] + EMAILS),
                rng.time(),
            )
            for user_id in user_ids
        ],
        "user_meta": numbered(
            *(
                (rng.user() or 0, rng.choice(meta_keys), rng.choice(NAMES))
                for _ in range(260)
            )
        ),
    }


def _generate_shop_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    orders = [
        (
            post_id,
            rng.choice(["shop_order"] * 6 + ["page", None]),
            rng.hot("wc-failed", ["wc-completed"]),
            rng.time(),
        )
        for post_id in range(40)
    ]
    statuses = SUBSCRIPTION_STATUSES + ["wc-cancelled", "wc-expired"] * 4
    subscriptions = [
        (
            post_id,
            "shop_subscription",
            rng.choice(statuses),
            rng.time(),
            rng.hot(0, [None, *range(50)]),
            rng.time(),
        )
        for post_id in range(100, 300)
    ]
    value_factories = {
        "_customer_user": lambda: rng.id_text(rng.user()),
        "_billing_period": lambda: rng.choice(
            ["month", "month", "year", "Month", "week", "NULL", "", None]
        ),
        "_subscription_resubscribe": lambda: rng.id_text(rng.randrange(90, 300)),
    }
    post_meta = [
        (rng.randrange(95, 300), key, value_factories[key]())
        for key in rng.choices(list(value_factories), [5, 3, 3], k=900)
    ]
    amounts = [
        "19.00",
        "19",
        "-19.5",
        "0.01",
        "19,00",
        " 19",
        "19.001",
        "19.",
        "1" * 13,
        "19\n",
        "",
        None,
    ]
    for _ in range(60):
        post_meta.append((rng.randrange(40), "_order_total", rng.choice(amounts)))
        post_meta.append(
            (
                rng.randrange(40),
                "_subscription_renewal",
                rng.id_text(rng.randrange(90, 130)),
            )
        )
    products = ["170209", "170209", "729842", "0170209", "170209 ", "7", "", None]
    item_meta = [("_product_id", product) for product in products] + [
        ("_line_total", amount) for amount in amounts
    ]
    return {
        "posts": orders + subscriptions,
        "post_meta": numbered(*post_meta),
        "order_items": numbered(
            *(
                (
                    rng.hot(rng.randrange(40), range(100, 310)),
                    rng.hot("tax", ["line_item"]),
                )
                for _ in range(400)
            )
        ),
        "order_item_meta": numbered(
            *((rng.randrange(410), *rng.choice(item_meta)) for _ in range(1200))
        ),
    }


def _generate_activity_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    def generate_login_attempt():
        result = rng.choice([1, 1, 1, 0, 2, None])
        return (
            rng.user(),
            rng.hot("admin", LOGIN_NAMES),
            rng.time(),
            result,
            rng.hot("10.9.9.9", IP_ADDRESSES),
        )

    def generate_transaction():
        epoch_seconds = int((rng.time(0) - datetime(1970, 1, 1)).total_seconds())
        return (
            rng.user(),
            rng.choice([epoch_seconds] * 12 + [0, -1, None]),
            rng.choice([10, 10, 30, -5, 0, None]),
            rng.choice(
                ["added"] * 4
                + ["deducted", "expired", "Added", "all", "NULL", "", None]
            ),
            rng.choice(
                ["redeemed", "redeemed", "redeemed", "earned", "Redeemed", None]
            ),
            rng.choice([1, 1, 2, 2, 3, 5, 63, 64, 200, 0, -7, None]),
        )

    unlock_action = "wlm_add_to_membership"
    return {
        "login_log": numbered(
            *rng.with_copies([generate_login_attempt() for _ in range(800)])
        ),
        "user_points": numbered(
            *rng.with_copies([generate_transaction() for _ in range(700)])
        ),
        "point_rules": [
            *((rule_id, unlock_action, 10) for rule_id in (1, 2, 5, 63, 64)),
            (3, unlock_action, None),
            (4, "other", 10),
        ],
    }


def _catalog(rng: _RandomDataGenerator) -> dict[str, list]:
    def generate_campaign():
        campaign_id = rng.choice([None, "", *(f"C{number}" for number in range(24))])
        status = rng.choice(["Sent"] * 6 + ["sent", "Draft", None])
        send_time, created_at = rng.choices(SEND_TIMES, k=2)
        return make_campaign(
            campaign_id, rng.choice(CAMPAIGN_NAMES), send_time, status, created_at
        )

    def generate_detail_page(number):
        audiences = rng.choices([*"AABBCCDEFG", "unknown", None], k=rng.randrange(4))
        messages = rng.choices(
            [f"M{number}", f"M{number}", "M0", "", None], k=rng.randrange(4)
        )
        return make_detail_page(
            f"C{number}", rng.choice(SEND_TIMES), audiences, messages
        )

    pages = [
        *(
            page(
                "campaigns",
                "email",
                [generate_campaign() for _ in range(9)] + [None, 7],
                page_no,
            )
            for page_no in (0, 2, 10, 11)
        ),
        page("campaigns", "sms", [generate_campaign() for _ in range(4)]),
        ("campaigns", "email", 1, 200, '{"data": [{"id": "C1"}'),
        *map(generate_detail_page, range(21)),
        page("campaign", "C21", None),
        (
            "campaign",
            "C22",
            0,
            200,
            '{"data": {"attributes": {"send_time": "2025-06-10"}}} trailing',
        ),
        *(error_page("campaign_events", f"C{number}", 503) for number in (3, 9, 15)),
        page("campaign_events", "C4", None),
        page(
            "metrics",
            "all",
            [make_metric("old", "Opened Email"), make_metric("", "Clicked Email")],
        ),
        page(
            "metrics",
            "all",
            [
                make_metric("mc", "Clicked Email"),
                make_metric("mo", "Opened Email"),
                make_metric("x", None),
            ],
            3,
        ),
        page("metrics", "all", [make_metric("late", "Opened Email")], 4),
        error_page("metrics", "all", 500, 5),
    ]
    return {"catalog_pages": rng.with_copies(pages)}


def _generate_feed_pages(rng: _RandomDataGenerator) -> dict[str, list]:
    def generate_member_page(resource, audience_id, page_no):
        members = [
            make_member(_random_profile_id(rng), rng.choice(EMAILS))
            for _ in range(rng.randrange(1, 7))
        ]
        return page(resource, audience_id, [*members, None, {"id": "P2"}], page_no)

    def generate_event():
        event_id = rng.choice([None, "", *(f"E{number}" for number in range(880, 940))])
        properties = rng.choice(
            [{"a": None, "b": {"c": [1, 2.5]}, "é": "x"}, {}, None, [1], '{"a": 1}']
        )
        return make_pulled_event(
            event_id, rng.choice(EVENT_TIMES), _random_profile_id(rng), properties
        )

    pages = [
        *(
            generate_member_page("segment", audience_id, page_no)
            for audience_id in "AC"
            for page_no in (0, 2, 10)
        ),
        *(
            generate_member_page("list", audience_id, page_no)
            for audience_id in "BDEG"
            for page_no in (0, 1)
        ),
        error_page("segment", "B", 404),
        page("segment", "D", []),
        *(
            generate_member_page("segment", "E", 0),
            error_page("segment", "E", 500, 1),
            error_page("segment", "E", 404, 2),
        ),
        *(error_page("segment", "F", 404), error_page("list", "F", 404)),
        *(
            generate_member_page("segment", "G", 0),
            error_page("segment", "G", 404, 1),
            error_page("segment", "G", 500, 2),
        ),
        *(
            ("segment", "A", 3, 200, None),
            ("segment", "A", 4, 200, "[]"),
            page("segment", "A", {"id": "P1"}, 5),
        ),
        *(
            page("events", metric_id, [generate_event() for _ in range(25)], page_no)
            for metric_id in ("mc", "mo")
            for page_no in range(4)
        ),
        *(
            ("events", "mo", 7, 200, "<html>"),
            error_page("events", "mo", 429, 8),
            page("events", "mo", "text", 9),
        ),
    ]
    return {"feed_pages": rng.with_copies(pages)}


def _generate_email_events(rng: _RandomDataGenerator) -> dict[str, list]:
    def generate_properties():
        messages = [
            "",
            None,
            "C2",
            "stale",
            *(f"M{number}" for number in range(0, 21, 2)),
        ]
        properties = {
            key: rng.choice(messages)
            for key in ("$message", "$attributed_message", "Message ID", "message_id")
        }
        names = ["Newsletter 10", "Fwd: Offer", "", None]
        properties |= {
            key: rng.choice(names) for key in ("Campaign Name", "Campaign Name ")
        }
        properties |= {
            "URL": rng.choice(["u1", "u2", "U2", "u3", "u4", ""]),
            "extra": {"$message": "M1"},
            "a/b": 0,
        }
        payload = json.dumps(
            {key: value for key, value in properties.items() if rng.random() < 0.35}
        )
        return rng.choice(
            [payload] * 20
            + [payload[:-1], payload + "x", f"[{payload}]", "null", "", None]
        )

    metrics = ["mo", "mo", "mo", "mc", "mc", "old"]
    events = [
        (
            f"E{number}",
            rng.choice(metrics),
            _random_profile_id(rng),
            rng.time(0),
            generate_properties(),
        )
        for number in range(900)
    ]
    old_event = ("E-old", "mo", "P1", datetime(2001, 1, 1), '{"$message": "M0"}')
    return {"email_events": rng.with_copies([*events, old_event])}


def _random_profile_id(rng: _RandomDataGenerator) -> str | None:
    return rng.hot("P0", [None, "", *(f"P{number}" for number in range(1, 25))])
