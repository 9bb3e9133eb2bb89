-- Every post row labelled with each tracker one of whose terms has all its words among the post's tokens.
with p as (
  select row_number() over () as rid, id, arrival,
         list_distinct(coalesce(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[\p{L}\p{N}_]+'), [])) as toks
  from posts
), terms as (
  select distinct tracker, term from (
    select tracker, lower(regexp_replace(unnest(string_split(tracker, ',')),
           '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g')) as term
    from trackers
  ) where term <> ''
), w as (
  select tracker, list_filter(string_split_regex(term, '\s+'), lambda x: x <> '') as words from terms
)
select id, arrival, tracker as keyword from (
  select distinct p.rid, p.id, p.arrival, w.tracker from p join w on list_has_all(p.toks, w.words)
)
