-- Original posts in English, the language compared ignoring case.
select id, arrival, lang, text from posts where is_retweet = false and lower(lang) = 'en'
