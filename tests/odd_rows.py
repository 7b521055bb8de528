"""Small random tables dominated by boundary values, nulls, duplicates and malformed text.

All data, including the credentials and the corrupted log lines, is synthetic.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from random import Random

from orderloom.sources.schemas import (
    EXPORT_FLAG_COLUMNS,
    EXPORT_TIMESTAMP_COLUMNS,
    HISTORY_VALUE_COLUMNS,
    MONEY_TYPE,
)
from tests.builders import at, day

ORDERS, LINES, INVOICES = 300, 400, 60

EDGE_CASE_TIMESTAMPS = [
    None,
    *map(
        at,
        (
            "1500-03-01",
            "1999-12-31 23:59:59.999999",
            "2000-01-01",
            "2008-05-01 12:00",
            "2019-12-31",
            "2025-03-30 02:30",
            "2025-04-16",
            "2025-04-16 00:00:00.000001",
            "2026-04-12",
            "2026-04-16",
            "2026-04-16 00:00:01",
            "2205-01-01",
        ),
    ),
]
DUE_DATES = [
    at(f"2025-04-{day_of_month}")
    for day_of_month in (12, 15, 16, 17, 18, 22, 23, 25, 28, 29)
]
PROVIDERS = [1, 1, 1, 1, 1, *range(2, 9), None, 0, -1, 99]
FLAG_VALUES = [0] * 12 + [1, 1, None, 2]
AMOUNTS = [None, *map(Decimal, ("0.00", "-5.50", "0.01", "120.00", "99999999.99"))]

EDGE_CASE_FLAG_TEXT = [
    None,
    "",
    " ",
    " 1 ",
    "TRUE",
    "fAlSe",
    "2",
    "yes",
    "\t0",
    "0\n",
    "falſe",
]
EDGE_CASE_TIMESTAMP_TEXT = [
    None,
    "",
    " 2025-04-05 11:44:52.997 ",
    "2025-04-05 11:44:52.1234567",
    "2025-02-30 10:00:00",
    "2025-04-05 24:00:00",
    "2025-04-05 23:59:60",
    "2025-04-05T11:44:52",
    "2025-03-30 02:30:00",
    "0001-01-01 00:00:00",
    "0000-01-01 00:00:00",
    "2025-04-05",
]
AMOUNT_TEXT = [
    "-$1,234.505",
    "259.6150",
    "0.004",
    "-0.005",
    "7",
    None,
    " ",
    "1e3",
    "$",
    ".5",
]

METRIC_PAIRS = [
    *(
        f"CPU_LOAD={value}"
        for value in ("12%", "80%", "80.1%", "99", "N/A", "", '"85.5 %"', "-3")
    ),
    *(f"MEM_USAGE={value}" for value in ("40.4%", "85%", "95.01%", "9.%", "1e3", '"')),
    *(f"PG_CACHE_HIT={value}" for value in ("99.5%", "95%", "94.99%", "98\n")),
    "PG_STATUS=DOWN",
    'PG_STATUS="DOWN"',
    "PG_STATUS=down",
    'NOTE="was CPU_LOAD=97% today"',
    'CUT="never closed',
    'SIZE="29 GB"x',
    "lower=1",
    "X_CPU_LOAD=99",
    "",
]
# Fake credentials, for tests only.
SECRET_FRAGMENTS = [
    *(
        "password",
        "PASSWD",
        "Api-Key",
        "apikey",
        "token",
        "secret",
        "secret_key",
        "PGPASSFILE",
    ),
    *(
        "=",
        "=",
        ":",
        " = ",
        " ",
        " ",
        "\t",
        "\r",
        "\n",
        '"',
        "'",
        "'",
        ";",
        ",",
        ")",
        "@",
    ),
    *(
        "Bearer ",
        "madeup12345",
        "x",
        "<b>&",
        "ä",
        "1pg+ssl://user:",
        "192.0.2.41",
        ".2207",
    ),
    "eyJmadeupAB.madeup.madeup",
    "AKIA" + "MADEUP00" * 2,
    "xoxb-" + "madeup" * 2,
    "ghp_" + "madeup" * 4,
    "-----BEGIN MADEUP PRIVATE KEY-----",
]
MARKDOWN_LINES = [
    *(
        "```",
        "````",
        "```sql",
        "   ``` ",
        "    ```",
        "~~~",
        "~~~~\r",
        "``` x",
        "",
        "plain",
    ),
    *(
        "# Über Größe",
        "## 2.5 Setup",
        "### Title {#Custom_Id} \r",
        "#No",
        "#\t🙂",
        "# 1.2.3.4 x",
    ),
    *(
        '<a id="Marker"></a> <b id="">',
        "# A {#x} b {#y}",
        "`[code](gone.md)` [a](b.md) [e]()",
    ),
]
LINK_FILES = [
    *(
        "",
        "",
        "a.md",
        "./b.md",
        "B.MD",
        "../README.md",
        "/README.md",
        "../tutorial//c.md",
        "c.md",
    ),
    *(
        "archive/old.md",
        "../../../../../../x.md",
        "../../run.sh",
        "../",
        "gone.md",
        " a.md",
    ),
    *(
        "https://example.org/a",
        "HTTPS://example.org/a.md",
        "mailto:someone@example.org",
        "NEWS.md",
    ),
]
LINK_ANCHORS = [
    "",
    "",
    "#",
    "#Über-Größe",
    "#25-setup",
    "#setup",
    "#custom-id",
    "#3-4-x",
    "#a#b",
]
DOCUMENTS = {
    "NEWS.md": None,
    "docs/README.md": None,
    "docs/entry-points/a.md": "entry-points",
    "docs/entry-points/b.md": "how-to",
    "docs/how-to/a.md": "how-to",
    "docs/how-to/b.md": "how-to",
    "docs/how-to/archive/old.md": "how-to",
    "docs/tutorial/b.md": "tutorial",
    "docs/tutorial/c.md": "tutorial",
    "docs/tutorial/notes.txt": "tutorial",
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table.

    Only primary keys are guaranteed valid, and about a third of the rows share one hot key.
    """
    rng = Random(seed)
    choice = rng.choice
    account_classes = ["insurer", "retail", "retail", "Retail", "retail ", None]
    return {
        "order_doc": [_order(rng, key) for key in range(1, ORDERS)],
        "order_intake": [_generate_intake_batch(rng, key) for key in range(1, 150)],
        "order_line": [
            {"order_line_id": key, "order_id": _generate_foreign_key(rng, ORDERS)}
            for key in range(1, LINES)
        ],
        "appointment": _inject_duplicates(
            rng, [_generate_service_event(rng) for _ in range(900)]
        ),
        "provider": [_generate_provider(rng, key) for key in range(-1, 9)],
        "counterparty": [
            {"counterparty_id": key, "account_class": name}
            for key, name in enumerate(account_classes, 1)
        ],
        "invoice": [_generate_invoice(rng, key) for key in range(1, INVOICES)],
        "importfehler": [
            {"order_id": choice([None, 999, *range(2, ORDERS, 20)])} for _ in range(20)
        ],
        "order_export": _inject_duplicates(
            rng, [_generate_order_change(rng, key) for key in range(1, 200)]
        ),
        "kpi_historie": _generate_kpi_history(rng),
        "host_log": _inject_duplicates(
            rng, [_generate_log_line(rng, key) for key in range(1, 900)]
        ),
        "doc_file": [
            {"path": "run.sh"},
            {"path": "docs/how-to/unread.md", "area": "how-to"},
            {"path": "docs/how-to/empty.md", "area": "how-to", "text": ""},
            *(
                _generate_markdown_page(rng, path, area)
                for path, area in DOCUMENTS.items()
            ),
        ],
    }


def generate_secret_text(rng: Random) -> str:
    """Concatenate random credential fragments and delimiters."""
    return "".join(rng.choices(SECRET_FRAGMENTS, k=rng.randrange(1, 14)))


def _inject_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Return the rows in order, inserting a duplicate of a previous row after about 10% of them."""
    output_rows = []
    for row in rows:
        output_rows.append(row)
        if rng.random() < 0.1:
            output_rows.append(rng.choice(output_rows))
    return output_rows


def _sample_with_edge_cases(
    rng: Random, typical_value: object, edge_cases: list
) -> object:
    return typical_value if rng.random() < 0.85 else rng.choice(edge_cases)


def _generate_foreign_key(rng: Random, upper_bound: int) -> int | None:
    skewed_key = 1 if rng.random() < 0.4 else rng.randrange(1, upper_bound)
    return _sample_with_edge_cases(rng, skewed_key, [None, 0, upper_bound + 7])


def _generate_relative_timestamp(rng: Random, *days_ago: int) -> object:
    typical_ts = at("2025-04-16") - timedelta(
        rng.choice(days_ago), hours=rng.choice([0, 0, -9])
    )
    return _sample_with_edge_cases(rng, typical_ts, EDGE_CASE_TIMESTAMPS)


def _order(rng: Random, order_id: int | None) -> dict:
    choice = rng.choice
    related_order_ids = [
        None,
        0,
        -4,
        1,
        order_id,
        999,
        *rng.sample(range(1, ORDERS), 12),
    ]
    return {
        "order_id": order_id,
        "order_number": choice([None, f"N{order_id}"]),
        "provider_id": choice(PROVIDERS),
        "customer_id": _generate_foreign_key(rng, 50),
        "counterparty_id": _generate_foreign_key(rng, 7),
        "invoice_provider_id": _generate_foreign_key(rng, INVOICES),
        "invoice_insurer_id": choice([None, _generate_foreign_key(rng, INVOICES)]),
        "invoice_customer_id": choice([None, 1, 2]),
        "payout_date": _sample_with_edge_cases(
            rng, choice(DUE_DATES), EDGE_CASE_TIMESTAMPS
        ),
        "erstellt_am": _generate_relative_timestamp(rng, 5, 9, 40, 100, 400),
        "scan_date": _generate_relative_timestamp(rng, 0, 3, 5, 38),
        "capture_date": _generate_relative_timestamp(rng, -6, 1, 4, 9),
        "geaendert_am": choice([None, at("2025-04-05 10:00"), at("2025-04-09 10:00")]),
        "import_type": _sample_with_edge_cases(rng, 0, [None, 1, 2, 9, *range(8)]),
        **{name: choice(FLAG_VALUES) for name in EXPORT_FLAG_COLUMNS},
        "correction_id": _sample_with_edge_cases(
            rng, choice([None, 0]), related_order_ids
        ),
        "order_id_deleted": _sample_with_edge_cases(rng, 0, related_order_ids),
        "net_amount": choice(AMOUNTS),
        "bearbeitungszeit_tage": choice([None, -1, 0, 2, 30]),
    }


def _generate_intake_batch(rng: Random, intake_id: int) -> dict:
    return {
        "order_intakeid": intake_id,
        "provider_id": rng.choice(PROVIDERS),
        "count_orders": _sample_with_edge_cases(
            rng, rng.choice([2, 40]), [None, 0, -3]
        ),
        "intake_date": _generate_relative_timestamp(rng, 1, 2, 3, 5, 42, 43, 90, 91),
        "invoice_print_date": _sample_with_edge_cases(
            rng, rng.choice(DUE_DATES), EDGE_CASE_TIMESTAMPS
        ),
    }


def _generate_service_event(rng: Random) -> dict:
    days_until_expiry = (
        -181,
        -180,
        -1,
        0,
        1,
        10,
        11,
        14,
        15,
        20,
        21,
        30,
        31,
        33,
        34,
        60,
        61,
        175,
    )
    return {
        "event_id": rng.choice([None, 1, 2, 3]),
        "order_line_id": _generate_foreign_key(rng, LINES),
        "datum": _generate_relative_timestamp(
            rng, *(180 - days for days in days_until_expiry)
        ),
        "erstellt_am": _generate_relative_timestamp(rng, 2, 7, 8, 200, 200, 200),
    }


def _generate_provider(rng: Random, provider_id: int) -> dict:
    choice = rng.choice
    exemptions = {
        2: {"service_type_id": 20, "provider_group_ids": [1]},
        3: {"provider_group_ids": [None, 2, 2, 1], "source_system_id": 4},
        4: {"source_system_id": 4, "do_not_capture_flag": 1},
        5: {"do_not_capture_flag": 1},
    }
    return {
        "provider_id": provider_id,
        "customer_no": choice([None, "P1"]),
        "company_name": choice([None, ' Müller, "Söhne"\n', "Plain"]),
        "service_type_id": choice([None, 0, 50]),
        "source_system_id": choice([None, 0, -1]),
        "do_not_capture_flag": choice([None, 0, 2]),
        "provider_group_ids": choice([None, [], [None], [7, 7]]),
        **exemptions.get(provider_id, {}),
    }


def _generate_invoice(rng: Random, invoice_id: int) -> dict:
    choice = rng.choice
    return {
        "invoice_id": invoice_id,
        "kind": _sample_with_edge_cases(
            rng, choice(["insurer", "insurer", "provider"]), ["Insurer", "other"]
        ),
        "datum": _generate_relative_timestamp(rng, -2, 14, 15, 30, 31, 60, 61, 90, 91),
        "status": _sample_with_edge_cases(rng, 1, [None, 2, 3, 10]),
        "istdeleted": choice(FLAG_VALUES),
        "correction_id": _sample_with_edge_cases(rng, choice([None, 0]), [-1, 5]),
        "zusatzposition": choice([None, [], [None], AMOUNTS]),
        "net_amount": choice(AMOUNTS),
        "provider_id": choice(PROVIDERS),
        "gross_amount": choice(AMOUNTS),
    }


def _generate_order_change(rng: Random, change_id: int) -> dict:
    timestamps = [
        f"2025-04-{day_of_month:02} 10:00:00" for day_of_month in (1, 5, 9, 12)
    ]
    return {
        **_order(rng, _generate_foreign_key(rng, ORDERS + 20)),
        "change_id": change_id,
        "export_date": day("2025-04-03") + timedelta(rng.choice([0, 1, 3, 6])),
        **{
            name: _sample_with_edge_cases(rng, "0", EDGE_CASE_FLAG_TEXT)
            for name in EXPORT_FLAG_COLUMNS
        },
        **{
            name: _sample_with_edge_cases(
                rng, rng.choice(timestamps), EDGE_CASE_TIMESTAMP_TEXT
            )
            for name in EXPORT_TIMESTAMP_COLUMNS
        },
        "net_amount": _sample_with_edge_cases(rng, "12.345", AMOUNT_TEXT),
    }


def _generate_kpi_history(rng: Random) -> list[dict]:
    values = [None, 0, -1200, 100, 102, 105, 110, 111, 500, 501, 1000, 12345]
    offsets = [-3, *range(10), 20, *range(363, 369)]
    return [
        {
            "snapshot_date": day("2025-04-16") - timedelta(offset),
            "origin": origin,
            "erstellt_am": rng.choice([None, at("2025-01-01 06:00")]),
            **{
                name: rng.choice(AMOUNTS if data_type == MONEY_TYPE else values)
                for name, data_type in HISTORY_VALUE_COLUMNS.items()
            },
        }
        for origin in ("warehouse", "legacy", "other")
        for offset in offsets
        if rng.random() < 0.85
    ]


def _generate_log_line(rng: Random, line_id: int) -> dict:
    choice = rng.choice
    typical_ts = at("2025-04-09") + timedelta(
        seconds=line_id * 90 - _sample_with_edge_cases(rng, 0, [1, 3600, 90000])
    )
    timestamp = _sample_with_edge_cases(
        rng, typical_ts, [typical_ts] * 20 + EDGE_CASE_TIMESTAMP_TEXT
    )
    duration = choice(["1.225", "5000", "4999.999999", "0.1234567", "7.", "3"])
    statement = choice(
        [
            "",
            "SELECT 1",
            "select 1",
            "a\nb",
            "duration: 9 ms  statement: x",
            *"ABCDEFGH",
        ]
    )
    severity = choice(["ERROR", "FATAL", "WARNING", "LOG:  said ERROR"])
    alert_key = choice(["cpu", "cpu!", "CPU", "backup_a.b", "backup", " x"])
    log_name, text = choice(
        [
            ("metrics", f"[{timestamp}] {' '.join(rng.sample(METRIC_PAIRS, 6))}"),
            ("alerts", f"[{timestamp}] {alert_key} now"),
            (
                "server",
                f"{timestamp} UTC LOG:  duration: {duration} ms  statement: {statement}",
            ),
            ("server", f"{timestamp} UTC {severity}:  {generate_secret_text(rng)}"),
        ]
    )
    return {
        "line_id": line_id,
        "host": choice(["db1", "db1", "db1", "db2", "", None]),
        "log_name": log_name,
        "text": _sample_with_edge_cases(
            rng, text, [None, "", text[: rng.randrange(len(text))], text, text]
        ),
    }


def _generate_markdown_page(rng: Random, path: str, area: str | None) -> dict:
    def generate_line() -> str:
        links = (
            f"[t]({rng.choice(LINK_FILES)}{rng.choice(LINK_ANCHORS)})" for _ in range(3)
        )
        return rng.choice([" !".join(links), rng.choice(MARKDOWN_LINES)])

    return {
        "path": path,
        "area": area,
        "text": "\n".join(generate_line() for _ in range(60)),
    }
