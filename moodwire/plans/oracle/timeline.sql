-- Resolved minute rows with readable UTC date-times.
with r as (
  select * from series_batches
  qualify row_number() over (partition by keyword, day, "timestamp" order by batch_id desc) = 1
)
select keyword, strftime(make_timestamp("timestamp" * 1000000), '%Y-%m-%d %H:%M:%S') as datetime,
       "count", sentiment, weighted
from r
