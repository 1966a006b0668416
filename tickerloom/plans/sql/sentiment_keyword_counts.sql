-- The training keywords in every article of the news.
-- uses: lexicon_features
SELECT article_id, pos_c, neg_c, neu_c FROM lexicon_features WHERE origin = 'news' AND lexicon = 'training'
