-- The features of the news under the short word lists.
-- uses: lexicon_features
SELECT * EXCLUDE (origin, lexicon) FROM lexicon_features WHERE origin = 'news' AND lexicon = 'serving'
