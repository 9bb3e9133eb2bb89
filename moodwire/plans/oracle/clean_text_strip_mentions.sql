-- Text with every mention and every '#' removed.
select id, replace(regexp_replace(text, '@[A-Za-z0-9_]*', '', 'g'), '#', '') as cleaned from posts
