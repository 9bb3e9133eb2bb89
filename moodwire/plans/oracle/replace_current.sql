-- The rows of the largest batch_id, one per keyword.
select distinct keyword, sentiment, weighted, "count"
from series_batches where batch_id = (select max(batch_id) from series_batches)
