"""The repair rules pinned on a hand-built audience (every row is made up for the test).

Subscribers: A active; B unsubscribed; C 'UNSUBSCRIBED'; D NULL status; E, F, G active;
H bounced; I twice (active and unsubscribed); J twice (both active); K 'Unsubscribed '
with a trailing space; L deleted; M with a NULL delete flag.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sendready.functions import DEFAULT_AS_OF
from sendready.plans import repair, validate
from sendready.sources.tables import SCHEMAS

SYNCED = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark):
    subs = [("A", "active", False), ("B", "unsubscribed", False), ("C", "UNSUBSCRIBED", False),
            ("D", None, False), ("E", "active", False), ("F", "active", False),
            ("G", "active", False), ("H", "bounced", False), ("I", "active", False),
            ("I", "unsubscribed", False), ("J", "active", False), ("J", "active", False),
            ("K", "Unsubscribed ", False), ("L", "active", True), ("M", "active", None)]
    subscribers = spark.createDataFrame(
        [(k, f"{k.lower()}@example.com", None, "NO", s, d, SYNCED) for k, s, d in subs],
        SCHEMAS["subscribers"])
    added = dt.datetime(2026, 6, 1)
    aud = [("R01", "A", "a1@example.com", False), ("R02", "A", "a2@example.com", False),
           ("R03", "B", "b@example.com", False), ("R04", "B", "b@example.com", False),
           ("R05", "C", "c@example.com", False), ("R06", "D", "d@example.com", False),
           ("R07", "E", None, False), ("R08", "E", "e@example.com", False),
           ("R09", "F", "", False), ("R10", "G", "g@example.com", True),
           ("R11", "H", " ", False), ("R12", "I", "i@example.com", False),
           ("R13", "J", "j@example.com", False), ("R14", "Z", "z@example.com", False),
           ("R15", None, "n@example.com", False), ("R16", "K", "k@example.com", False),
           ("R17", "L", "l@example.com", False), ("R18", "M", "m@example.com", False),
           ("R19", "A", "a3@example.com", None),
           # the same row loaded twice
           ("R20", "J", "j2@example.com", False), ("R20", "J", "j2@example.com", False)]
    audience = spark.createDataFrame(
        [(r, "CMP-1", k, e, "NO", added, d, SYNCED) for r, k, e, d in aud],
        SCHEMAS["campaign_audience"])
    return audience, subscribers


def test_repaired_keys(tables):
    audience, subscribers = tables
    rows = repair.repaired_audience(audience, subscribers).collect()
    got = {(r.subscriber_key, r.email) for r in rows}
    assert got == {("A", "a1@example.com"), ("E", "e@example.com"), ("H", " "),
                   ("J", "j@example.com"), ("K", "k@example.com")}
    assert {r.reason for r in rows} == {"validated: deduplicated, consent-checked"}
    assert {r.created_at.replace(tzinfo=dt.timezone.utc) for r in rows} == {DEFAULT_AS_OF}


def test_audit_classes_sum_to_live_rows(tables):
    audience, subscribers = tables
    audit = {(r.audience_row_id, r["class"]): r.rows
             for r in repair.repair_audit(audience, subscribers).collect()}
    assert audit == {
        ("R01", "kept"): 1, ("R02", "duplicate"): 1, ("R03", "unsubscribed"): 1,
        ("R04", "duplicate"): 1, ("R05", "unsubscribed"): 1, ("R06", "unknown_status"): 1,
        ("R07", "missing_email"): 1, ("R08", "kept"): 1, ("R09", "missing_email"): 1,
        ("R11", "kept"): 1, ("R12", "unsubscribed"): 1, ("R13", "kept"): 1,
        ("R14", "unknown_subscriber"): 1, ("R15", "null_key"): 1, ("R16", "kept"): 1,
        ("R17", "unknown_subscriber"): 1, ("R18", "unknown_subscriber"): 1,
        ("R20", "duplicate"): 2}
    live = audience.where(F.col("_deleted").eqNullSafe(False)).count()
    assert sum(audit.values()) == live


def test_stats_and_profile(tables):
    audience, subscribers = tables
    (s,) = repair.repair_stats(audience, subscribers).collect()
    # 19 live rows; distinct keys A B C D E F H I J Z K L M = 13; NULL key counts as duplicate.
    assert (s.audience_rows, s.repaired_rows, s.duplicate_rows, s.unsubscribed_members) == (19, 5, 6, 3)
    (p,) = repair.key_profile(audience).collect()
    assert (p.total_rows, p.unique_keys, p.duplicate_rows) == (19, 13, 6)
    (v,) = validate.integrity_counts(audience, subscribers).collect()
    assert (v.missing_emails, v.unsubscribed_members) == (2, 3)


def test_consent_violations_count_each_member_once(tables):
    audience, subscribers = tables
    rows = {r.subscriber_key: r.audience_rows
            for r in repair.consent_violations(audience, subscribers).collect()}
    assert rows == {"B": 2, "C": 1, "I": 1}


def test_defect_samples(tables):
    audience, subscribers = tables
    got = {(r.defect, r.subscriber_key, r.keys_with_defect)
           for r in repair.defect_samples(audience, subscribers, k=2).collect()}
    # Duplicated keys: A, B, E and J (J also has an identical repeat).
    assert got == {("duplicate", "A", 4), ("duplicate", "B", 4), ("missing_email", "E", 2),
                   ("missing_email", "F", 2), ("unsubscribed", "B", 3),
                   ("unsubscribed", "C", 3)}


def test_empty_inputs(spark):
    audience = spark.createDataFrame([], SCHEMAS["campaign_audience"])
    subscribers = spark.createDataFrame([], SCHEMAS["subscribers"])
    assert repair.repaired_audience(audience, subscribers).count() == 0
    assert repair.repair_stats(audience, subscribers).count() == 0
    assert repair.repair_audit_summary(audience, subscribers).count() == 0
