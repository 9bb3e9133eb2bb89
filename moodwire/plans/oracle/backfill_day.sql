-- Records of topic sentiment, each once, with their JSON fields read strictly:
-- keyword and text must be strings, scores numbers; NaN reads as null.
with recs as (
  select * from messages where topic = 'sentiment'
  qualify row_number() over (partition by topic, "partition", "offset" order by arrival) = 1
), j as (
  select *, case when json_valid(value) and json_type(value) = 'OBJECT' then value end as doc from recs
), d as (
  select topic, "partition", "offset", key, value, arrival,
    case when json_type(doc, '$.keyword') = 'VARCHAR' then doc->>'$.keyword' end as keyword,
    case when json_type(doc, '$.text') = 'VARCHAR' then doc->>'$.text' end as text,
    case when json_type(doc, '$.sentiment') in ('BIGINT', 'UBIGINT', 'DOUBLE')
          and not isnan((doc->>'$.sentiment')::double) then (doc->>'$.sentiment')::double end as sentiment,
    case when json_type(doc, '$.weighted') in ('BIGINT', 'UBIGINT', 'DOUBLE')
          and not isnan((doc->>'$.weighted')::double) then (doc->>'$.weighted')::double end as weighted,
    (epoch_us(arrival) // 60000000 + 1) * 60 as ts
  from j
), m as (
  select keyword, strftime(make_timestamp(ts * 1000000), '%Y%m%d') as day, ts as "timestamp", key,
         cast(round(sentiment * 1e12) as hugeint) as s12, cast(round(weighted * 1e12) as hugeint) as w12
  from d where keyword is not null
), k as (
  select keyword, day, "timestamp",
    -- mean in thousandths, halves away from zero, with integer arithmetic
    (sign(sum(s12)) * ((2 * abs(sum(s12)) + count(s12) * 1000000000) // (2 * count(s12) * 1000000000)))::bigint as s3,
    (sign(sum(w12)) * ((2 * abs(sum(w12)) + count(w12) * 1000000000) // (2 * count(w12) * 1000000000)))::bigint as w3,
    count(key)::int as "count"
  from m group by all
)
select keyword, day, "timestamp", (s3 / 1000.0)::decimal(4,3) as sentiment, (w3 / 1000.0)::decimal(4,3) as weighted,
       "count" from k where day = '20250308'
