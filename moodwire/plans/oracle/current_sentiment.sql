-- Resolved rows of the newest minute.
with r as (
  select * from series_batches
  qualify row_number() over (partition by keyword, day, "timestamp" order by batch_id desc) = 1
)
select keyword, sentiment, weighted, "count" from r where "timestamp" = (select max("timestamp") from r)
