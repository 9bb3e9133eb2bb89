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
), t as (
  select strftime(make_timestamp(ts * 1000000), '%Y%m%d') as day,
         strftime(make_timestamp(ts * 1000000), '%Y-%m-%d %H:%M:%S') as "timestamp",
         case when regexp_full_match(key, '-?[0-9]+') then try_cast(key as bigint) end as id, keyword, text
  from d where keyword is not null
)
select day, "timestamp", id, keyword, text from t where id is not null and day = '20250308'
qualify row_number() over (partition by day, id order by "timestamp" desc, keyword desc, text desc nulls last) = 1
