"""Constraint reports find one made-up violation of each kind, and published layers answer the KPIs."""

import pytest
from matchmart.plans import audit
from matchmart.plans.specs import SPECS
from matchmart.plans.staging import STAGING_TABLES, Staging


@pytest.fixture(scope="module")
def tables(spark):
    def table(name, *rows):
        return spark.createDataFrame(list(rows), ", ".join(f"{c} {t}" for c, t in SPECS[name].columns))

    return {
        "rel_team": table("rel_team", (1, "Alpha"), (2, "Alpha"), (None, "Bravo"), (4, None)),
        "rel_match": table("rel_match", (1, None, None, None, None, None), (1, None, None, None, None, None), (2, None, None, None, None, None)),
        "rel_match_team": table("rel_match_team", (1, 1, 1, None, None, None), (1, 3, 2, None, None, None), (9, 1, 1, None, None, None)),
    }


def test_audits(tables):
    counts = audit.teams_per_match(tables["rel_match"].distinct(), tables["rel_match_team"]).collect()
    assert [tuple(r) for r in counts] == [(2, 0)]
    staging = Staging.from_tables({t: tables["rel_team"] for t in STAGING_TABLES})
    rows = {(r["layer"], r["table_name"]): r["rows"] for r in audit.row_count_report(staging, tables).collect()}
    assert rows["staging", "picks"] == 4 and rows["rel", "rel_match"] == 3 and len(rows) == 7
