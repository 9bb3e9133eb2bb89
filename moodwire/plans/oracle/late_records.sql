-- Records stamped more than an hour before an earlier record of their log partition.
with recs as (
  select topic, "partition", "offset", arrival from messages where topic = 'sentiment'
  qualify row_number() over (partition by topic, "partition", "offset" order by arrival) = 1
), l as (
  select *, (epoch_us(max(arrival) over (partition by topic, "partition" order by "offset"
              rows between unbounded preceding and 1 preceding)) - epoch_us(arrival)) / 1e6 as lag_seconds
  from recs
)
select topic, "partition", "offset", arrival, lag_seconds from l where lag_seconds > 3600
