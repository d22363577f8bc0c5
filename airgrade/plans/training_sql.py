"""DuckDB SQL reference queries for model-independent outputs of :mod:`airgrade.plans.training`."""

from airgrade.plans.gaps_sql import IMPUTE_COLUMN_MEANS
from airgrade.plans.shared_sql import band

_DATED_AND_FILLED = f"""
    (SELECT row_id, obs_date, obs_time FROM hourly_readings)
    JOIN ({IMPUTE_COLUMN_MEANS}) USING (row_id)
    WHERE obs_date IS NOT NULL AND obs_time BETWEEN 0 AND 23 AND co_a + co_b IS NOT NULL
"""

ASSEMBLE_FEATURES = f"""
SELECT row_id, obs_time::DOUBLE AS f0, co_a AS f1, flag_a::DOUBLE AS f2, co_b AS f3,
       flag_b::DOUBLE AS f4, day(obs_date)::DOUBLE AS f5, month(obs_date)::DOUBLE AS f6,
       year(obs_date)::DOUBLE AS f7
FROM {_DATED_AND_FILLED}
"""

# Ground-truth band for every archive row and site used for training or scoring.
SITE_LABELS = f"""
SELECT row_id, obs_date, unnest(['a', 'b']) AS site,
       unnest([{band("co_8h_a")}, {band("co_8h_b")}]) AS label
FROM {_DATED_AND_FILLED}
"""
