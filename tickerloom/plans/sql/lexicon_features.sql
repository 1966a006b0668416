-- The hand features of every prepared text under both sets of word lists.
-- uses: prepared_text
WITH lexicons (lexicon, positive, negative, neutral) AS (VALUES
    ('training',
        'tăng trưởng,lợi nhuận tăng,doanh thu tăng,cổ tức,kỷ lục,thành công,bứt phá,tích cực,phục hồi,tăng mạnh,'
        || 'hoàn tất,ký kết,tăng vọt,chia cổ tức,lãi ròng tăng,vượt kế hoạch,tăng,lãi,vượt,khả quan',
        'thua lỗ,lỗ ròng,bán giải chấp,xử phạt,vi phạm,cảnh báo,kiểm soát,lao dốc,bán ròng,sụt giảm,giảm sâu,'
        || 'tăng lỗ,lỗ nặng,giảm mạnh,đình chỉ,hủy niêm yết,lỗ,giảm,phạt,rủi ro',
        'nghị quyết,điều lệ,đăng ký cuối cùng,thay đổi nhân sự,đại hội đồng,niêm yết,cbtt,sửa đổi,'
        || 'báo cáo tài chính,tài liệu họp,thông báo,bctc,giải trình'),
    ('serving',
        'tăng trưởng,lợi nhuận tăng,doanh thu tăng,cổ tức,kỷ lục,thành công,bứt phá,tích cực,phục hồi',
        'thua lỗ,lỗ ròng,bán giải chấp,xử phạt,vi phạm,cảnh báo,lao dốc,bán ròng,sụt giảm',
        'nghị quyết,điều lệ,đăng ký cuối cùng,thay đổi nhân sự,thông báo,bctc,giải trình')
), matched AS (
    -- The serving patterns are the first two of each list.
    SELECT *, [
        regexp_matches(full_norm, 'tăng[\s\v\x85\pZ]+PCT'), regexp_matches(full_norm, 'lợi nhuận.{0,20}tăng'),
        'chia cổ tức' IN full_norm, 'kỷ lục' IN full_norm, regexp_matches(full_norm, 'MONEY.{0,10}cổ tức'),
        regexp_matches(full_norm, 'PCT[\s\v\x85\pZ]*(so|tăng)'), regexp_matches(full_norm, 'vượt[\s\v\x85\pZ]+kế hoạch')
    ] AS good_signs, [
        regexp_matches(full_norm, 'lỗ[\s\v\x85\pZ]+MONEY'), regexp_matches(full_norm, 'giảm[\s\v\x85\pZ]+PCT'),
        'xử phạt' IN full_norm, 'bán giải chấp' IN full_norm, 'cảnh báo' IN full_norm, 'kiểm soát' IN full_norm,
        'thua lỗ' IN full_norm, 'lỗ nặng' IN full_norm
    ] AS bad_signs
    FROM prepared_text
), counted AS (
    SELECT *,
        len([word FOR word IN string_split(positive, ',') IF word IN full_raw])::INT AS pos_c,
        len([word FOR word IN string_split(negative, ',') IF word IN full_raw])::INT AS neg_c,
        len([word FOR word IN string_split(neutral, ',') IF word IN full_raw])::INT AS neu_c,
        list_sum(if(lexicon = 'serving', good_signs[:2], good_signs)::INT[])::INT AS strong_pos,
        list_sum(if(lexicon = 'serving', bad_signs[:2], bad_signs)::INT[])::INT AS strong_neg
    FROM matched, lexicons
)
SELECT origin, lexicon, article_id, pos_c, neg_c, neu_c, pos_c / total AS pos_r, neg_c / total AS neg_r,
    neu_c / total AS neu_r, (pos_c - neg_c) / total AS net_sentiment, (pos_c + neg_c) / total AS sentiment_confidence,
    strong_pos, strong_neg, strong_pos - strong_neg AS strong_net,
    regexp_matches(title, '^[A-Z]{2,5}:[\s\v\x85\pZ]')::INT AS is_ticker_title,
    (summary_clean <> '')::INT AS has_summary,
    ('%' IN title OR 'PCT' IN full_norm)::INT AS has_pct,
    regexp_matches(full_norm, 'tỷ|triệu|MONEY')::INT AS has_money,
    len(regexp_extract_all(title_content, '[^\s\v\x85\pZ]+'))::INT AS title_content_len,
    len(regexp_extract_all(summary_clean, '[^\s\v\x85\pZ]+'))::INT AS summary_len,
    (lower(volatility_level) IS NOT DISTINCT FROM 'high')::INT AS volatility_high
FROM (SELECT *, pos_c + neg_c + neu_c + 1e-9 AS total FROM counted)
