-- The mean of the keyword features in each class.
-- uses: hand_features, clean_labels
SELECT label, count(*) AS row_count, avg(pos_c) AS pos_c, avg(neg_c) AS neg_c, avg(neu_c) AS neu_c,
    avg(strong_pos) AS strong_pos, avg(strong_neg) AS strong_neg, avg(net_sentiment) AS net_sentiment
FROM hand_features JOIN clean_labels USING (article_id)
GROUP BY label
