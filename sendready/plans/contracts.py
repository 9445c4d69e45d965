"""Checks of tables against their declared field rules.

The rules, a short list, are read first; from them each table gets one aggregation that counts
the violations of all its fields in one scan.  A new rule needs no code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

TEXT_TYPES = ("Text", "EmailAddress")
RULE_COLUMNS = ["table_name", "field_name", "field_type", "required", "primary_key", "max_length"]


def violations(rule: Row, value: Column) -> Column:
    """The rule with the number of values that break it."""
    text, none = rule.field_type in TEXT_TYPES, F.lit(0).cast("long")
    missing = value.isNull() | (value == "") if text else value.isNull()
    return F.struct(
        F.lit(rule.table_name).alias("table_name"), F.lit(rule.field_name).alias("field_name"),
        (F.count_if(missing) if rule.required else none).alias("null_violations"),
        (F.count_if(F.length(value) > rule.max_length) if text and rule.max_length is not None else none).alias("length_violations"),
        (F.count(F.lit(1)) - F.count_distinct(value) if rule.primary_key else none).alias("duplicate_rows"))


def check_field_contract(rules: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per rule: the rule and its null, length and duplicate violation counts.  A rule for
    a table or field that does not exist has none."""
    rules = rules.select(*RULE_COLUMNS).dropDuplicates(["table_name", "field_name"])
    counts = ["null_violations", "length_violations", "duplicate_rows"]
    checked = [rules.select("table_name", "field_name", *[F.lit(0).cast("long").alias(c) for c in counts]).limit(0)]
    listed = rules.collect()
    for name, df in tables.items():
        checks = [violations(r, df[f"`{r.field_name}`"].cast("string")) for r in listed
                  if r.table_name == name and r.field_name in df.columns]
        if checks:
            checked.append(df.agg(F.array(*checks).alias("c")).select(F.inline("c")))
    found = reduce(DataFrame.unionByName, checked)
    return rules.join(found, ["table_name", "field_name"], "left").fillna(0, counts).select(*RULE_COLUMNS, *counts)


FIELD_CONTRACT_SQL = """
WITH cells AS (
  SELECT 'subscribers' AS table_name, f.field_name, f.value FROM subscribers s,
    (SELECT unnest([
      {'field_name': 'subscriber_key', 'value': s.subscriber_key},
      {'field_name': 'email', 'value': s.email},
      {'field_name': 'signup_date', 'value': CAST(s.signup_date AS VARCHAR)},
      {'field_name': 'country', 'value': s.country},
      {'field_name': 'status', 'value': s.status}], recursive := true)) f
  UNION ALL
  SELECT 'campaign_audience', f.field_name, f.value FROM campaign_audience a,
    (SELECT unnest([
      {'field_name': 'audience_row_id', 'value': a.audience_row_id},
      {'field_name': 'subscriber_key', 'value': a.subscriber_key},
      {'field_name': 'email', 'value': a.email},
      {'field_name': 'country', 'value': a.country},
      {'field_name': 'added_date', 'value': CAST(a.added_date AS VARCHAR)}], recursive := true)) f
  UNION ALL
  SELECT 'engagement_events', f.field_name, f.value FROM engagement_events e,
    (SELECT unnest([
      {'field_name': 'event_id', 'value': e.event_id},
      {'field_name': 'subscriber_key', 'value': e.subscriber_key},
      {'field_name': 'event_type', 'value': e.event_type},
      {'field_name': 'event_date', 'value': CAST(e.event_date AS VARCHAR)},
      {'field_name': 'campaign_id', 'value': e.campaign_id}], recursive := true)) f),
rules AS (SELECT DISTINCT * FROM field_contracts),
agg AS (
  SELECT c.table_name, c.field_name,
    count(*) FILTER (WHERE r.required AND (c.value IS NULL OR
      (r.field_type IN ('Text', 'EmailAddress') AND c.value = ''))) AS null_violations,
    count(*) FILTER (WHERE r.field_type IN ('Text', 'EmailAddress') AND r.max_length IS NOT NULL
      AND length(c.value) > r.max_length) AS length_violations,
    count(*) AS n, count(DISTINCT c.value) AS d
  FROM cells c JOIN rules r ON r.table_name = c.table_name AND r.field_name = c.field_name
  GROUP BY 1, 2)
SELECT r.table_name, r.field_name, r.field_type, r.required, r.primary_key, r.max_length,
       coalesce(a.null_violations, 0) AS null_violations,
       coalesce(a.length_violations, 0) AS length_violations,
       CASE WHEN r.primary_key THEN coalesce(a.n - a.d, 0) ELSE 0 END AS duplicate_rows
FROM rules r LEFT JOIN agg a ON a.table_name = r.table_name AND a.field_name = r.field_name
"""
