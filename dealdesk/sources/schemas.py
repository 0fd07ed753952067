"""Schemas of the input tables."""

from __future__ import annotations

SCHEMAS = {
    "raw_order_lines": """
        ordernumber bigint, orderlinenumber int, quantityordered string, priceeach string, msrp string,
        salesamount string, orderdate string, status string, qtr_id int, month_id int, year_id int,
        productline string, productcode string, customername string, phone string, addressline1 string,
        addressline2 string, city string, state string, postalcode string, country string, territory string,
        contactlastname string, contactfirstname string, dealsize string, exported_at timestamp""",
    "export_files": "file_id bigint, file_name string, received_at timestamp, file_bytes binary",
    "deals": """
        deal_id bigint, ordernumber bigint, orderdate timestamp_ntz, qtr_id int, month_id int, year_id int,
        quantityordered int, priceeach double, msrp double, status string, productline string,
        productcode string, customername string, country string""",
    "deal_contexts": """
        context_id bigint, requested_at timestamp, productline string, quantityordered double, msrp double,
        priceeach double, month_id int, year_id int, asked_discount double, discount_min double,
        discount_max double, discount_step double""",
    "score_log": """
        deal_id bigint, model_name string, split_name string, scored_at timestamp, actual_class int,
        p_lost double, p_pending double, p_won double""",
    "batch_log": """
        run_id bigint, step_no bigint, epoch_no int, split_name string, loss double, grad_norm double,
        n_rows int, n_correct int""",
    "geocode_replies": """
        reply_id bigint, city string, state string, country string, replied_at timestamp,
        latitude double, longitude double""",
    "gazetteer": "city string, state string, country string, latitude double, longitude double",
    "city_fixes": "misspelt string, corrected string",
    "phone_countries": "country string, calling_code string, trunk_rule string",
    "area_codes": "country string, city string, area_code string",
    "model_terms": "model_name string, class_id int, feature string, weight double",
}

# Most countries have no states, so a table may omit the column.
OPTIONAL_COLUMNS = ("state",)


def column_names(table_name: str) -> list[str]:
    """Return the column names in an input table's declared schema."""
    return [column.split()[0] for column in SCHEMAS[table_name].split(",")]
