-- The features of the labelled articles.
-- uses: lexicon_features
SELECT * EXCLUDE (origin, lexicon) FROM lexicon_features WHERE origin = 'labels' AND lexicon = 'training'
