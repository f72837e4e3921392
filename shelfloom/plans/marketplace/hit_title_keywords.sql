-- uses: typed_snapshots
WITH sellers AS (
    SELECT title, row_number() OVER (ORDER BY sale_count DESC, row_no) AS seller_no
    FROM typed_snapshots WHERE price >= 0 AND sale_count > 1000 QUALIFY seller_no <= 50
), keywords AS (
    SELECT unnest(words) AS keyword, generate_subscripts(words, 1) AS word_no
    FROM (SELECT ['补水', '保湿', '美白', '抗皱', '紧致', '舒缓', '控油', '祛痘', '防晒', '隔离',
        '粉底', '口红', '眼影', '睫毛', '眉笔', '面膜', '精华', '面霜', '爽肤水', '洁面', '眼霜',
        '乳液', '套装', '礼盒', '男士', '孕妇', '敏感肌', '修护', '补水保湿', '控油祛痘',
        '美白淡斑', '抗衰老'] AS words)
)
SELECT keyword, count(*) AS titles,
    (row_number() OVER (ORDER BY count(*) DESC, min(seller_no), word_no))::INT AS keyword_rank
FROM sellers JOIN keywords ON contains(title, keyword)
GROUP BY keyword, word_no QUALIFY keyword_rank <= 15
