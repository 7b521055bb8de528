"""Declared schemas and primary keys of every table the library reads."""

from __future__ import annotations

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

TIMESTAMP_TYPE = "timestamp_ntz"
MONEY_TYPE = "decimal(18,2)"

ORDER_COLUMNS = {
    "order_id": "bigint",
    "provider_id": "bigint",
    "customer_id": "bigint",
    "counterparty_id": "bigint",
    "invoice_provider_id": "bigint",
    "invoice_insurer_id": "bigint",
    "invoice_customer_id": "bigint",
    "payout_date": TIMESTAMP_TYPE,
    "capture_date": TIMESTAMP_TYPE,
    "import_type": "int",
    "exported": "int",
    "in_progress": "int",
    "deleted": "int",
    "correction_id": "bigint",
    "altid": "bigint",
    "order_id_deleted": "bigint",
    "order_number": "string",
    "erstellt_am": TIMESTAMP_TYPE,
    "net_amount": MONEY_TYPE,
    "scan_date": TIMESTAMP_TYPE,
    "bearbeitungszeit_tage": "int",
    "geaendert_am": TIMESTAMP_TYPE,
}

# Order columns that the legacy database exports as strings.
EXPORT_FLAG_COLUMNS = ("exported", "in_progress", "deleted")
EXPORT_TIMESTAMP_COLUMNS = (
    "payout_date",
    "capture_date",
    "erstellt_am",
    "scan_date",
    "geaendert_am",
)
EXPORT_AMOUNT_COLUMNS = ("net_amount",)
EXPORT_TEXT_COLUMNS = (
    *EXPORT_FLAG_COLUMNS,
    *EXPORT_TIMESTAMP_COLUMNS,
    *EXPORT_AMOUNT_COLUMNS,
)

# The twelve KPIs: intake, scan backlog, capture backlog, unbilled expiry and open invoices.
KPIS = ("e1", "e2", "s1", "s2", "s3", "d0", "d1", "d2", "d3", "d4", "c1", "c2")

HISTORY_VALUE_COLUMNS = {
    **{kpi: MONEY_TYPE if kpi == "c1" else "int" for kpi in KPIS},
    "estimated_gross_sum": MONEY_TYPE,
    "working_days_to_month_end": "int",
    "expiringe_vo_gesamt": "int",
}
HISTORY_COLUMNS = {
    "snapshot_date": "date",
    **HISTORY_VALUE_COLUMNS,
    "erstellt_am": TIMESTAMP_TYPE,
    "aktualisiert_am": TIMESTAMP_TYPE,
}

SCHEMAS: dict[str, ColumnTypes] = {
    "order_doc": ORDER_COLUMNS,
    "order_intake": {
        "order_intakeid": "bigint",
        "provider_id": "bigint",
        "count_orders": "int",
        "intake_date": TIMESTAMP_TYPE,
        "invoice_print_date": TIMESTAMP_TYPE,
    },
    "order_line": {"order_line_id": "bigint", "order_id": "bigint"},
    "appointment": {
        "event_id": "bigint",
        "order_line_id": "bigint",
        "datum": TIMESTAMP_TYPE,
        "erstellt_am": TIMESTAMP_TYPE,
    },
    "provider": {
        "provider_id": "bigint",
        "customer_no": "string",
        "company_name": "string",
        "contact_person": "string",
        "service_type_id": "int",
        "source_system_id": "int",
        "do_not_capture_flag": "int",
        "provider_group_ids": "array<int>",
    },
    "counterparty": {"counterparty_id": "bigint", "account_class": "string"},
    "invoice": {
        "invoice_id": "bigint",
        "kind": "string",
        "rnr": "string",
        "datum": TIMESTAMP_TYPE,
        "status": "int",
        "net_amount": MONEY_TYPE,
        "istdeleted": "int",
        "correction_id": "bigint",
        "zusatzposition": f"array<{MONEY_TYPE}>",
        "provider_id": "bigint",
        "gross_amount": MONEY_TYPE,
    },
    "importfehler": {"order_id": "bigint"},
    "order_export": {
        "change_id": "bigint",
        "export_date": "date",
        **{
            name: "string" if name in EXPORT_TEXT_COLUMNS else dtype
            for name, dtype in ORDER_COLUMNS.items()
        },
    },
    "kpi_historie": {"snapshot_date": "date", "origin": "string", **HISTORY_COLUMNS},
    "host_log": {
        "line_id": "bigint",
        "host": "string",
        "log_name": "string",
        "text": "string",
    },
    "doc_file": {"path": "string", "area": "string", "text": "string"},
}

PRIMARY_KEYS = {
    "order_doc": "order_id",
    "order_intake": "order_intakeid",
    "order_line": "order_line_id",
    "provider": "provider_id",
    "counterparty": "counterparty_id",
    "invoice": "invoice_id",
}


def to_ddl(columns: ColumnTypes) -> str:
    """Convert a column-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
