"""Every job with an exact answer agrees with its reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tessera.plans import ( listings,
                           
                           voters, voters_sql)
from tests.conftest import assert_same_rows, duck


def test_voter_name_parts_match_sql_apart_from_row_id(spark, odd):
    df = voters.clean_voter_names(spark, odd)
    assert df.select("ROW_ID").distinct().count() == df.count()
    assert_same_rows(df.drop("ROW_ID"), duck(odd), voters_sql.CLEAN_VOTER_NAMES_WITHOUT_ID)
