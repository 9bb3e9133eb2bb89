-- Count-weighted daily rollup of the resolved minute series.
with r as (
  select * from series_batches
  qualify row_number() over (partition by keyword, day, "timestamp" order by batch_id desc) = 1
)
select keyword, day, sum("count")::bigint as "count",
       sum(case when sentiment is not null then "count" * sentiment end)::double / nullif(sum("count"), 0) as sentiment,
       sum(case when weighted is not null then "count" * weighted end)::double / nullif(sum("count"), 0) as weighted
from r group by all
