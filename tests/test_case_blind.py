"""Facts and report with texts matched whatever their case and trailing spaces."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tests.golden import golden_frames
from wardhouse.plans import reports as R
from wardhouse.plans.model import StarModel

# The statement of the exact fact over tables whose compared texts are folded beforehand. Folded
# diagnosis codes are then replaced by the smallest dictionary code that folds to them.
FOLD = "regexp_replace(lower({0}), ' +$', '')"
FOLDED_TABLES = f"""
CREATE SCHEMA folded;
CREATE VIEW folded.transfers AS SELECT * REPLACE ({FOLD.format('careunit')} AS careunit) FROM main.transfers;
CREATE VIEW folded.diagnoses_icd AS SELECT * REPLACE ({FOLD.format('icd_code')} AS icd_code) FROM main.diagnoses_icd;
CREATE VIEW folded.d_icd_diagnoses AS
    SELECT {FOLD.format('icd_code')} AS icd_code, icd_version, min(long_title) AS long_title FROM main.d_icd_diagnoses GROUP BY 1, 2;
CREATE VIEW folded.omr AS SELECT o.* REPLACE (n.name AS result_name) FROM main.omr o LEFT JOIN
    (SELECT {FOLD.format('result_name')} AS f, min(result_name) AS name FROM main.omr GROUP BY 1) n
    ON n.f = {FOLD.format('o.result_name')};
CREATE VIEW main.codes AS SELECT {FOLD.format('icd_code')} || '_' || icd_version AS f, min(icd_code || '_' || icd_version) AS code
    FROM main.d_icd_diagnoses GROUP BY 1;
SET search_path = 'folded,main';
"""


def test_report_finds_a_product_in_any_spelling(spark):
    m = StarModel(golden_frames(spark))
    facts = m.case_blind().fact_observation
    exact = R.transfusion_report(m.fact_observation, m.dim_date, m.dim_concept).collect()
    for name in ("packed red blood cells", "PACKED RED BLOOD CELLS  "):
        assert R.transfusion_report_case_blind(facts, m.dim_date, m.dim_concept, name).collect() == exact
    assert R.transfusion_report_case_blind(facts, m.dim_date, m.dim_concept, " packed red blood cells").count() == 0
    twice = m.dim_concept.unionByName(m.dim_concept.withColumn("name_char", F.upper("name_char")))
    assert R.transfusion_report_case_blind(facts, m.dim_date, twice).collect() == exact
