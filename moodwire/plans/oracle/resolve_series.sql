-- The stored series at its latest state: per key, the row of the largest batch_id.
select keyword, day, "timestamp", sentiment, weighted, "count"
from series_batches
qualify row_number() over (partition by keyword, day, "timestamp" order by batch_id desc) = 1
