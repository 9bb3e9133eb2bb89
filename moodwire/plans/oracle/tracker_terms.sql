-- Each tracker's distinct comma-separated terms, trimmed and lower-cased.
select distinct tracker, term from (
  select tracker, lower(regexp_replace(unnest(string_split(tracker, ',')),
         '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g')) as term
  from trackers
) where term <> ''
