WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY hourtime, pro_one, succrate_one, pro_two, succrate_two, pro_three, succrate_three, pro_four, succrate_four, pro_five, succrate_five, pro_six, succrate_six, pro_seven, succrate_seven, pro_eight, succrate_eight, pro_nine, succrate_nine, pro_ten, succrate_ten) AS row_count
    FROM hour_ranking
)
SELECT hourtime, position, province, success_rate, row_count::BIGINT AS row_count
FROM counted,
     LATERAL (VALUES (1, pro_one, succrate_one),
                     (2, pro_two, succrate_two),
                     (3, pro_three, succrate_three),
                     (4, pro_four, succrate_four),
                     (5, pro_five, succrate_five),
                     (6, pro_six, succrate_six),
                     (7, pro_seven, succrate_seven),
                     (8, pro_eight, succrate_eight),
                     (9, pro_nine, succrate_nine),
                     (10, pro_ten, succrate_ten)) AS t(position, province, success_rate)
WHERE province IS NOT NULL
