-- Text with every '#' removed.
select id, replace(text, '#', '') as cleaned from posts
