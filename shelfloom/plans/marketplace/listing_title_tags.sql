-- uses: typed_snapshots
SELECT row_no,
    regexp_matches(coalesce(title, ''),
        '套装|组合|礼盒|套盒|整套|系列|全套|三件套|两件套|四件套')::INT AS is_set,
    CASE WHEN regexp_matches(title, '面膜|贴膜|泥膜') THEN '面膜'
        WHEN contains(title, '霜') THEN '面霜'
        WHEN regexp_matches(title, '水乳|爽肤水|乳液|精华水|柔肤水') THEN '水乳'
        WHEN regexp_matches(title, '精华|原液|安瓶') THEN '精华'
        WHEN contains(title, '眼膜') THEN '眼霜'
        WHEN regexp_matches(title, '洁面|洗面奶|卸妆') THEN '洁面'
        WHEN regexp_matches(title, '防晒|隔离') THEN '防晒'
        WHEN regexp_matches(title, '口红|唇膏|唇彩|唇釉') THEN '口红'
        WHEN regexp_matches(title, '粉底|气垫|BB|CC|粉饼') THEN '粉底'
        WHEN contains(title, '眼影') THEN '眼影'
        WHEN regexp_matches(title, '腮红|修容|高光') THEN '腮红'
        WHEN contains(title, '睫毛') THEN '睫毛'
        WHEN regexp_matches(title, '眉笔|眉粉|染眉膏') THEN '眉笔' ELSE '其他' END AS category
FROM typed_snapshots
