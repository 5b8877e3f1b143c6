"""Tests for incoming row validation against hand-computed verdicts."""

from __future__ import annotations

from unittest.mock import patch

from tests.support import to_multiset, make_df
from tillstone.operators import joins
from tillstone.operators.admission import validate_rows
from tillstone.operators.constraints import ColumnSpec, TableSpec

MEMBERS_SPEC = TableSpec(
    "members",
    (
        ColumnSpec("member_id", "bigint"),
        ColumnSpec(
            "alias", "string", max_length=5, required=False, unique_by="lower(alias)"
        ),
    ),
)
EXISTING_ROWS = [(1, "ada"), (2, None)]
INCOMING_CASES = [
    (1, "new", "duplicate"),
    (3, "ADA", "duplicate"),
    (4, "too long", "malformed"),
    (4, "bo", "accepted"),
    (5, "Bo", "duplicate"),
    (5, "cy", "duplicate"),
    (6, None, "accepted"),
    (7, None, "accepted"),
    (7, None, "duplicate"),
    (None, "di", "malformed"),
    (8, "di", "accepted"),
]


def test_accepts_only_first_row_per_unique_key_without_sampling(spark, as_if_large):
    rows = [
        (entry_no, 0, None, member_id, alias, [])
        for entry_no, (member_id, alias, _) in enumerate(INCOMING_CASES)
    ]
    incoming_df = make_df(spark, MEMBERS_SPEC.log_ddl, rows)
    existing_df = make_df(spark, MEMBERS_SPEC.ddl, EXISTING_ROWS)
    with patch.object(joins, "hot_keys") as mock_hot_keys:
        validated_df = validate_rows(incoming_df, MEMBERS_SPEC, existing_df, parents={})
    mock_hot_keys.assert_not_called()
    expected = enumerate(verdict for *_, verdict in INCOMING_CASES)
    assert to_multiset(validated_df.select("entry_no", "verdict")) == to_multiset(
        expected
    )
