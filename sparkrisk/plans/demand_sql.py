"""DuckDB SQL reference queries for ``demand``, excluding results that depend on the random forest model."""

from sparkrisk.plans.drift_sql import anderson_statistics, batches_and_reference
from sparkrisk.plans.quality_sql import BATCH_QUALITY

MONITORED_FORECASTS = f"""
SELECT batch_id, round(any_value(me), 3) AS me, round(any_value(mae), 3) AS mae,
    round(count(statistic) / 9, 3) AS drift_share, round(count(*) FILTER (statistic > 1.961) / 9, 3) AS strict_share
FROM monitor_batches
LEFT JOIN ({BATCH_QUALITY}) USING (batch_id)
LEFT JOIN ({anderson_statistics(batches_and_reference("batch_id"))}) ON scope = batch_id
GROUP BY batch_id
"""
