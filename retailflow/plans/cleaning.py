"""From a raw export to validated, typed transactions.

The stages, in order: null tokens become nulls; exact repeats and repeated ids
are dropped on the raw text (earliest line wins); text is stripped and cased,
dates and numbers parsed; missing values are recovered from lookups learned
once and from ``total = price * quantity``; rows still missing a measure are
dropped; the flag is labelled, the item defaulted, quantity and total rounded
half to even; calendar columns are added. The table rules are checked on the
result before anything is returned.

Data crosses the network twice for the full rows: the keep-first shuffle on the
raw id and the final sort. The lookups are small aggregates, staged so that
Spark can broadcast them by their size, and the uniqueness rule shuffles only the id.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from retailflow.functions import label_flag, null_tokens_to_null, ratio_round, round_half_even
from retailflow.operators.dedup import dedup_transactions, first_copy_lines
from retailflow.operators.quality import (
    assert_no_violations,
    clean_row_rules,
    null_counts,
    rule_violations,
)
from retailflow.operators.repair import (
    category_price_item_lookup,
    item_price_lookup,
    recover_missing_values,
)
from retailflow.operators.standardize import add_calendar, drop_incomplete, standardize_fields
from retailflow.schema import CLEAN_COLUMNS, DATA_COLUMNS, ORDER_COLUMN, UNKNOWN_ITEM
from retailflow.sources.staging import stage, unstage

log = logging.getLogger(__name__)

CLEAN_RULE_ORDER = (
    "unique_id",
    "positive_price",
    "positive_quantity",
    "positive_total",
    "identity",
    "date_present",
    "not_null",
    "discount_allowed",
)


def ingest_raw_export(table: DataFrame) -> DataFrame:
    """The export under its declared all-text schema, null tokens turned into nulls.

    Every row is kept, repeats included; other values stay as exported, padding too.
    """
    cols = [F.col(ORDER_COLUMN).cast("long").alias(ORDER_COLUMN)]
    cols += [null_tokens_to_null(F.col(c).cast("string")).alias(c) for c in DATA_COLUMNS]
    return table.select(*cols)


@dataclass
class CleaningRun:
    """The intermediate frames of one cleaning run; ``standardized`` and the lookups are staged, the rest are lazy."""

    raw: DataFrame
    deduped: DataFrame
    standardized: DataFrame
    item_prices: DataFrame
    category_items: DataFrame
    recovered: DataFrame
    finished: DataFrame
    stage_paths: tuple[str, ...] = ()
    null_counts: dict | None = None

    def release(self) -> None:
        """Drop the staged rows and lookups; frames of this run cannot be used afterwards."""
        for path in self.stage_paths:
            unstage(self.standardized, path)
        self.stage_paths = ()


def finish_rows(recovered: DataFrame) -> DataFrame:
    """Drop rows still missing a measure, label, default, round and add calendar columns.

    Keeps ``line_no`` after the 14 clean columns so rows can be traced back.
    """
    kept = drop_incomplete(recovered)
    labelled = kept.select(
        "transaction_id",
        "customer_id",
        "category",
        F.coalesce(F.col("item"), F.lit(UNKNOWN_ITEM)).alias("item"),
        "price_per_unit",
        round_half_even(F.col("quantity")).try_cast("long").alias("quantity"),
        round_half_even(F.col("total_spent"), 2).alias("total_spent"),
        "payment_method",
        "location",
        "transaction_date",
        label_flag(F.col("discount_applied")).alias("discount_applied"),
        ORDER_COLUMN,
    )
    return add_calendar(labelled).select(*CLEAN_COLUMNS, ORDER_COLUMN)


def prepare_cleaning(raw: DataFrame, date_formats=("yyyy-M-d",)) -> CleaningRun:
    """Build every stage of a cleaning run over ingested ``raw`` rows.

    The deduplicated, standardised rows are staged once as Parquet under the
    checkpoint root: the two lookups, the fill, the checks and the output all
    read them, so the keep-first shuffle runs once, and lineage is cut there.
    The lookups are staged too: Spark then knows their size when it plans the
    fill, and does not shuffle the rows when a lookup is small.
    """
    deduped = dedup_transactions(raw)
    std = standardize_fields(deduped, date_formats=date_formats, raw_discount=True)
    seen = Observation("parsed null counts")
    std, path = stage(std.observe(seen, *_null_count_columns(DATA_COLUMNS)), "standardized")
    item_prices, prices_path = stage(item_price_lookup(std), "item-prices")
    category_items, items_path = stage(category_price_item_lookup(std), "category-items")
    recovered = recover_missing_values(std, item_prices, category_items)
    paths = (path, prices_path, items_path)
    run = CleaningRun(raw, deduped, std, item_prices, category_items, recovered, finish_rows(recovered), paths)
    run.null_counts = {"coerced": dict(seen.get)}
    return run


def _null_count_columns(cols) -> list:
    return [F.count_if(F.col(c).isNull()).alias(c) for c in cols]


# Checks that stop a cleaning run; the remaining table rules are enforced when the table is loaded.
CLEANING_GATE = ("unique_id", "positive_price", "positive_quantity", "identity", "date_present")


def clean_rule_violations(finished: DataFrame) -> DataFrame:
    """(rule, violations) of the table rules over cleaned rows, all eight rules listed."""
    return rule_violations(finished, clean_row_rules(), "transaction_id", CLEAN_RULE_ORDER)


def cleaning_gate_violations(finished: DataFrame) -> DataFrame:
    """(rule, violations) of the checks that stop a cleaning run."""
    rules = {k: v for k, v in clean_row_rules().items() if k in CLEANING_GATE}
    return rule_violations(finished, rules, "transaction_id", CLEANING_GATE)


def clean_transactions(
    raw: DataFrame, strict: bool = True, run: CleaningRun | None = None, sort: bool = True
) -> DataFrame:
    """One validated, typed row per transaction, sorted by date then id.

    ``sort=False`` skips the final global sort for consumers that do not need
    the order (joins, merges, staging), saving a range shuffle.

    With ``strict`` the cleaning checks (unique ids, positive price and
    quantity, price x quantity = total, a date on every row) run first, in one
    aggregate job, and a violation raises
    :class:`~retailflow.operators.quality.RuleViolation`, so nothing
    downstream is written. Null counts per column before cleaning (gathered
    while the parsed rows are staged) and after it (gathered by the check job)
    are logged and kept in ``run.null_counts``; neither costs a pass of its own.
    """
    run = run or prepare_cleaning(raw)
    if strict:
        after = Observation("cleaned null counts")
        observed = run.finished.observe(after, *_null_count_columns(CLEAN_COLUMNS))
        assert_no_violations(cleaning_gate_violations(observed), "clean_transactions")
        run.null_counts = {**(run.null_counts or {}), "cleaned": dict(after.get)}
    log.info("null counts per column: %s", run.null_counts)
    rows = run.finished.select(*CLEAN_COLUMNS)
    return rows.orderBy("transaction_date", "transaction_id") if sort else rows


def cleaning_null_profile(run: CleaningRun) -> DataFrame:
    """Null counts per column of the parsed rows (flag judged raw) and of the cleaned rows."""
    coerced = null_counts(run.standardized, list(DATA_COLUMNS), "coerced")
    cleaned = null_counts(run.finished, list(CLEAN_COLUMNS), "cleaned")
    return coerced.unionByName(cleaned)


def row_fates(run: CleaningRun) -> DataFrame:
    """One row per raw line: line_no, transaction_id as exported and its fate.

    fate is ``duplicate_row`` (an earlier line is equal in all eleven columns),
    ``duplicate_id`` (an earlier remaining line has the same raw id),
    ``unrecoverable`` (a measure is still missing after recovery) or ``kept``.
    Every join is on ``line_no``, which is unique, so no key is hot.
    """
    firsts = first_copy_lines(run.raw).withColumn("_first_copy", F.lit(True))
    complete = F.col("price_per_unit").isNotNull() & F.col("quantity").isNotNull() & F.col("total_spent").isNotNull()
    deduped = run.recovered.select(ORDER_COLUMN, complete.alias("_complete"))
    fates = (
        run.raw.select(ORDER_COLUMN, "transaction_id")
        .join(firsts, ORDER_COLUMN, "left")
        .join(deduped, ORDER_COLUMN, "left")
    )
    fate = (
        F.when(F.col("_first_copy").isNull(), F.lit("duplicate_row"))
        .when(F.col("_complete").isNull(), F.lit("duplicate_id"))
        .when(~F.col("_complete"), F.lit("unrecoverable"))
        .otherwise(F.lit("kept"))
    )
    return fates.select(ORDER_COLUMN, "transaction_id", fate.alias("fate"))


def quarantine_rejected_rows(run: CleaningRun, with_raw_values: bool = False) -> DataFrame:
    """Every raw line cleaning leaves out, with its reason; ``with_raw_values`` adds all raw columns."""
    out = row_fates(run).where(F.col("fate") != "kept").withColumnRenamed("fate", "reason")
    if with_raw_values:
        raw = run.raw.drop("transaction_id")
        out = out.join(raw, ORDER_COLUMN, "inner")
    return out


def cleaning_audit(run: CleaningRun) -> DataFrame:
    """One row: rows and columns in and out, repeats removed, rows dropped and percent kept.

    Three counts suffice: raw lines, deduplicated lines (the staged rows) and
    cleaned rows; repeats removed and rows dropped are their differences. No
    row-level join or shuffle of row contents is needed.
    """
    deduped = run.standardized.agg(F.count(F.lit(1))).scalar()
    cleaned = run.finished.agg(F.count(F.lit(1))).scalar()
    counts = run.raw.agg(F.count(F.lit(1)).alias("raw_rows")).select(
        "raw_rows", deduped.alias("_deduped"), cleaned.alias("clean_rows")
    )
    return counts.select(
        "raw_rows",
        F.lit(len(DATA_COLUMNS)).alias("raw_columns"),
        (F.col("raw_rows") - F.col("_deduped")).cast("long").alias("duplicates_removed"),
        (F.col("_deduped") - F.col("clean_rows")).cast("long").alias("rows_dropped"),
        F.col("clean_rows").cast("long"),
        F.lit(len(CLEAN_COLUMNS)).alias("clean_columns"),
        ratio_round(F.col("clean_rows"), F.col("raw_rows"), 100, 1).alias("pct_kept"),
    )


# ---- the same rules in DuckDB SQL, over a view named ``retail_export`` ----------------------

# Outer white space as Python strips it (Unicode White_Space plus U+001C..U+001F).
_SQL_SPACE = r"[\t\n\x0b\x0c\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_SQL_NULL_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
))


def _sql_null(c: str) -> str:
    return f"CASE WHEN {c} IN ({_SQL_NULL_TOKENS}) THEN NULL ELSE {c} END"


def _sql_strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_SQL_SPACE}+|{_SQL_SPACE}+$', '', 'g')"


def _sql_title(c: str) -> str:
    runs = f"regexp_extract_all({_sql_strip(c)}, '(\\p{{L}}+|\\P{{L}}+)')"
    cased = f"array_to_string(list_transform({runs}, lambda x: upper(x[1]) || lower(x[2:])), '')"
    return f"regexp_replace({cased}, '\\bAnd\\b', 'and', 'g')"


def _sql_number(c: str) -> str:
    s = _sql_strip(c)
    pattern = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    v = f"TRY_CAST({s} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({s}, '{pattern}') AND NOT isinf({v}) THEN {v} END"


def _sql_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN TRY_CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
    )


def _sql_day_first_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN TRY_CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"
    )


def _sql_cleaning(table: str, date_sql) -> dict[str, str]:
    """The cleaning steps over ``table`` as DuckDB statements, dates read by ``date_sql``."""
    ingested = "SELECT line_no, " + ", ".join(f"{_sql_null(c)} AS {c}" for c in DATA_COLUMNS) + f" FROM {table}"
    dedup = f"SELECT * FROM ({ingested}) QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no) = 1"
    columns = ", ".join(
        [
            "line_no",
            f"{_sql_strip('transaction_id')} AS transaction_id",
            f"{_sql_strip('customer_id')} AS customer_id",
            f"{_sql_title('category')} AS category",
            f"{_sql_strip('item')} AS item",
            f"{_sql_number('price_per_unit')} AS price_per_unit",
            f"{_sql_number('quantity')} AS quantity",
            f"{_sql_number('total_spent')} AS total_spent",
            f"{_sql_title('payment_method')} AS payment_method",
            f"{_sql_title('location')} AS location",
            f"{date_sql('transaction_date')} AS transaction_date",
        ]
    )
    dedup_std = f"SELECT {columns}, discount_applied FROM ({dedup})"
    item_prices = f"""
SELECT item, arg_min(price_per_unit, line_no) AS price_per_unit
FROM ({dedup_std}) WHERE item IS NOT NULL AND price_per_unit IS NOT NULL GROUP BY item
"""
    category_items = f"""
SELECT category, CAST(price_per_unit AS DECIMAL(18,6)) AS price_per_unit, arg_min(item, line_no) AS item
FROM ({dedup_std}) WHERE item IS NOT NULL AND price_per_unit IS NOT NULL
GROUP BY category, CAST(price_per_unit AS DECIMAL(18,6))
"""
    recovered = f"""
WITH s AS ({dedup_std}),
ip AS ({item_prices}),
ci AS ({category_items}),
a AS (SELECT s.line_no, s.transaction_id, s.category, s.item,
             COALESCE(s.price_per_unit, ip.price_per_unit) AS p, s.quantity AS q, s.total_spent AS t
      FROM s LEFT JOIN ip ON s.price_per_unit IS NULL AND s.item = ip.item),
b AS (SELECT line_no, transaction_id, category, item,
             COALESCE(p, CASE WHEN q IS NOT NULL AND t IS NOT NULL AND q <> 0 THEN t / q END) AS p,
             COALESCE(q, CASE WHEN p IS NOT NULL AND t IS NOT NULL AND p <> 0 THEN t / p END) AS q,
             COALESCE(t, p * q) AS t
      FROM a)
SELECT b.line_no, b.transaction_id, b.category, COALESCE(b.item, ci.item) AS item,
       b.p AS price_per_unit, b.q AS quantity, b.t AS total_spent
FROM b LEFT JOIN ci ON b.item IS NULL AND b.p IS NOT NULL
     AND b.category IS NOT DISTINCT FROM ci.category AND CAST(b.p AS DECIMAL(18,6)) = ci.price_per_unit
"""
    cleaned = f"""
WITH r AS ({recovered}),
s AS ({dedup_std})
SELECT s.transaction_id, s.customer_id, s.category, COALESCE(r.item, 'Unknown Item') AS item,
       r.price_per_unit, CAST(round_even(r.quantity, 0) AS BIGINT) AS quantity,
       round_even(r.total_spent * 100, 0) / 100 AS total_spent,
       s.payment_method, s.location, s.transaction_date,
       CASE lower(s.discount_applied) WHEN 'true' THEN 'Yes' WHEN 'false' THEN 'No' ELSE 'Unknown' END AS discount_applied,
       CAST(year(s.transaction_date) AS INTEGER) AS year, CAST(month(s.transaction_date) AS INTEGER) AS month,
       strftime(s.transaction_date, '%Y-%m') AS year_month
FROM r JOIN s USING (line_no)
WHERE r.price_per_unit IS NOT NULL AND r.quantity IS NOT NULL AND r.total_spent IS NOT NULL
"""
    return {
        "ingested": ingested,
        "dedup": dedup,
        "dedup_std": dedup_std,
        "item_prices": item_prices,
        "category_items": category_items,
        "recovered": recovered,
        "cleaned": cleaned,
        "columns": columns,
    }


_EXPORT_SQL = _sql_cleaning("retail_export", _sql_date)
_LEGACY_SQL = _sql_cleaning("legacy_export", _sql_day_first_date)

_SQL_INGESTED = _EXPORT_SQL["ingested"]
_SQL_FLAG = "CASE lower(discount_applied) WHEN 'true' THEN 'Yes' WHEN 'false' THEN 'No' ELSE 'Unknown' END"
_SQL_DEDUP_STANDARDIZED = _EXPORT_SQL["dedup_std"]

INGEST_RAW_EXPORT_SQL = _SQL_INGESTED

DEDUP_TRANSACTIONS_SQL = _EXPORT_SQL["dedup"]

STANDARDIZE_FIELDS_SQL = f"SELECT {_EXPORT_SQL['columns']}, {_SQL_FLAG} AS discount_applied FROM ({_SQL_INGESTED})"

ITEM_PRICE_LOOKUP_SQL = _EXPORT_SQL["item_prices"]

CATEGORY_PRICE_ITEM_LOOKUP_SQL = _EXPORT_SQL["category_items"]

RECOVER_MISSING_VALUES_SQL = _EXPORT_SQL["recovered"]

CLEAN_TRANSACTIONS_SQL = _EXPORT_SQL["cleaned"] + "ORDER BY s.transaction_date, s.transaction_id\n"

MISSING_PATTERNS_SQL = f"""
WITH s AS ({_SQL_DEDUP_STANDARDIZED}),
p AS (SELECT concat_ws(',',
         CASE WHEN item IS NULL THEN 'item' END, CASE WHEN price_per_unit IS NULL THEN 'price_per_unit' END,
         CASE WHEN quantity IS NULL THEN 'quantity' END, CASE WHEN total_spent IS NULL THEN 'total_spent' END,
         CASE WHEN discount_applied IS NULL THEN 'discount_applied' END) AS pattern,
         (item IS NULL OR price_per_unit IS NULL OR quantity IS NULL OR total_spent IS NULL) AS any4,
         discount_applied IS NULL AS nd
      FROM s),
g AS (SELECT pattern, COUNT(*) AS n FROM p GROUP BY pattern
      UNION ALL SELECT '__any__', COUNT(*) FILTER (WHERE any4 OR nd) FROM p
      UNION ALL SELECT '__any_but_discount__', COUNT(*) FILTER (WHERE any4) FROM p),
t AS (SELECT COUNT(*) AS total FROM p)
SELECT pattern, n AS rows, CAST((2 * n * 10000 + total) // (2 * total) AS DOUBLE) / 100 AS pct_rows FROM g, t
"""

DUPLICATE_ID_REPORT_SQL = f"""
WITH r AS ({_SQL_INGESTED})
SELECT {_sql_strip('transaction_id')} AS transaction_id, COUNT(*) AS copies,
       COUNT(DISTINCT ({", ".join(DATA_COLUMNS)})) AS versions,
       COUNT(DISTINCT transaction_id) AS raw_ids, MIN(line_no) AS first_line_no, MAX(line_no) AS last_line_no
FROM r WHERE transaction_id IS NOT NULL
GROUP BY {_sql_strip('transaction_id')} HAVING COUNT(*) >= 2
"""

LATE_ROWS_REPORT_SQL = f"""
WITH s AS (SELECT line_no, {_sql_strip('transaction_id')} AS transaction_id, {_sql_date('transaction_date')} AS d
           FROM ({_SQL_INGESTED})),
h AS (SELECT *, MAX(d) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water FROM s)
SELECT line_no, transaction_id, d AS transaction_date, high_water, CAST(high_water - d AS INTEGER) AS days_late
FROM h WHERE high_water - d > 7
"""

_SQL_RULE_COUNTS = """
SELECT 'unique_id' AS rule, COUNT(*) - COUNT(DISTINCT transaction_id)
         - CASE WHEN COUNT(*) FILTER (WHERE transaction_id IS NULL) > 0 THEN 1 ELSE 0 END AS violations FROM c
UNION ALL SELECT 'positive_price', COUNT(*) FILTER (WHERE NOT COALESCE(price_per_unit > 0, FALSE)) FROM c
UNION ALL SELECT 'positive_quantity', COUNT(*) FILTER (WHERE NOT COALESCE(quantity > 0, FALSE)) FROM c
UNION ALL SELECT 'positive_total', COUNT(*) FILTER (WHERE NOT COALESCE(total_spent > 0, FALSE)) FROM c
UNION ALL SELECT 'identity', COUNT(*) FILTER (
    WHERE NOT COALESCE(abs(price_per_unit * quantity - total_spent) < 0.01, FALSE)) FROM c
UNION ALL SELECT 'date_present', COUNT(*) FILTER (WHERE transaction_date IS NULL) FROM c
UNION ALL SELECT 'not_null', COUNT(*) FILTER (WHERE transaction_id IS NULL OR customer_id IS NULL OR category IS NULL
    OR item IS NULL OR price_per_unit IS NULL OR quantity IS NULL OR total_spent IS NULL OR payment_method IS NULL
    OR location IS NULL OR transaction_date IS NULL OR discount_applied IS NULL OR year IS NULL OR month IS NULL
    OR year_month IS NULL) FROM c
UNION ALL SELECT 'discount_allowed', COUNT(*) FILTER (
    WHERE NOT COALESCE(discount_applied IN ('Yes', 'No', 'Unknown'), FALSE)) FROM c
"""

VALIDATE_CLEAN_RULES_SQL = f"WITH c AS ({CLEAN_TRANSACTIONS_SQL}) {_SQL_RULE_COUNTS}"

LEDGER_RULE_CHECK_SQL = f"""
WITH c AS (SELECT * FROM txn_ledger) {_SQL_RULE_COUNTS}
UNION ALL SELECT 'calendar', COUNT(*) FILTER (WHERE NOT COALESCE(
    year = year(transaction_date) AND month = month(transaction_date)
    AND year_month = strftime(transaction_date, '%Y-%m'), FALSE)) FROM c
"""

CLEANING_AUDIT_SQL = f"""
WITH r AS (SELECT COUNT(*) AS n FROM retail_export),
d AS (SELECT COUNT(*) AS n FROM ({DEDUP_TRANSACTIONS_SQL})),
c AS (SELECT COUNT(*) AS n FROM ({CLEAN_TRANSACTIONS_SQL}))
SELECT r.n AS raw_rows, 11 AS raw_columns, r.n - d.n AS duplicates_removed, d.n - c.n AS rows_dropped,
       c.n AS clean_rows, 14 AS clean_columns, CAST((2 * c.n * 1000 + r.n) // (2 * r.n) AS DOUBLE) / 10 AS pct_kept
FROM r, d, c
"""

DEPENDENCY_VIOLATIONS_SQL = f"""
WITH s AS ({_SQL_DEDUP_STANDARDIZED}), k AS (SELECT * FROM s WHERE item IS NOT NULL AND price_per_unit IS NOT NULL)
SELECT 'item_price' AS rule, item AS key, COUNT(DISTINCT price_per_unit) AS distinct_values
FROM k GROUP BY item HAVING COUNT(DISTINCT price_per_unit) > 1
UNION ALL
SELECT 'category_price_item', COALESCE(category, '') || ' | ' || CAST(CAST(CAST(price_per_unit AS DECIMAL(18,6)) AS DECIMAL(18,2)) AS VARCHAR),
       COUNT(DISTINCT item)
FROM k GROUP BY category, CAST(price_per_unit AS DECIMAL(18,6)) HAVING COUNT(DISTINCT item) > 1
"""

LEGACY_RULE_VIOLATIONS_SQL = f"""
WITH c AS ({_LEGACY_SQL["cleaned"]})
SELECT 'unique_id' AS rule, COUNT(*) - COUNT(DISTINCT transaction_id)
         - CASE WHEN COUNT(*) FILTER (WHERE transaction_id IS NULL) > 0 THEN 1 ELSE 0 END AS violations FROM c
UNION ALL SELECT 'null_id', COUNT(*) FILTER (WHERE transaction_id IS NULL) FROM c
UNION ALL SELECT 'positive_price', COUNT(*) FILTER (WHERE NOT COALESCE(price_per_unit > 0, FALSE)) FROM c
UNION ALL SELECT 'positive_quantity', COUNT(*) FILTER (WHERE NOT COALESCE(quantity > 0, FALSE)) FROM c
UNION ALL SELECT 'positive_total', COUNT(*) FILTER (WHERE NOT COALESCE(total_spent > 0, FALSE)) FROM c
UNION ALL SELECT 'identity', COUNT(*) FILTER (
    WHERE NOT COALESCE(abs(price_per_unit * quantity - total_spent) < 0.01, FALSE)) FROM c
UNION ALL SELECT 'date_present', COUNT(*) FILTER (WHERE transaction_date IS NULL) FROM c
UNION ALL SELECT 'discount_allowed', COUNT(*) FILTER (
    WHERE NOT COALESCE(discount_applied IN ('Yes', 'No', 'Unknown'), FALSE)) FROM c
"""

LEGACY_VALID_ROWS_SQL = f"""
WITH c AS ({_LEGACY_SQL["cleaned"]}),
n AS (SELECT transaction_id, COUNT(*) AS copies FROM c WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
SELECT c.* FROM c JOIN n USING (transaction_id)
WHERE n.copies = 1 AND c.price_per_unit > 0 AND c.quantity > 0 AND c.total_spent > 0
  AND abs(c.price_per_unit * c.quantity - c.total_spent) < 0.01 AND c.transaction_date IS NOT NULL
"""

LEGACY_LEDGER_BACKFILL_SQL = f"""
WITH v AS ({LEGACY_VALID_ROWS_SQL})
SELECT * FROM txn_ledger
UNION ALL
SELECT v.* FROM v WHERE v.transaction_id NOT IN (SELECT transaction_id FROM txn_ledger)
"""

EXPORT_MONTH_RECONCILIATION_SQL = f"""
WITH e AS (SELECT year_month, COUNT(*) AS n, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c
           FROM ({_EXPORT_SQL["cleaned"]}) GROUP BY year_month),
l AS (SELECT year_month, COUNT(*) AS n, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c
      FROM txn_ledger GROUP BY year_month)
SELECT COALESCE(l.year_month, e.year_month) AS year_month,
       COALESCE(l.n, 0) AS ledger_orders, COALESCE(e.n, 0) AS export_orders,
       CAST(COALESCE(l.c, 0) AS DOUBLE) / 100 AS ledger_revenue, CAST(COALESCE(e.c, 0) AS DOUBLE) / 100 AS export_revenue,
       COALESCE(e.n, 0) - COALESCE(l.n, 0) AS orders_diff,
       CAST(COALESCE(e.c, 0) - COALESCE(l.c, 0) AS DOUBLE) / 100 AS revenue_diff
FROM l FULL OUTER JOIN e ON l.year_month = e.year_month
"""
