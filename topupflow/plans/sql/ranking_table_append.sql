SELECT hourtime, pro_one, succrate_one, pro_two, succrate_two, pro_three, succrate_three, pro_four, succrate_four, pro_five, succrate_five, pro_six, succrate_six, pro_seven, succrate_seven, pro_eight, succrate_eight, pro_nine, succrate_nine, pro_ten, succrate_ten FROM hour_ranking
UNION ALL
SELECT hourtime, pro_one, succrate_one, pro_two, succrate_two, pro_three, succrate_three, pro_four, succrate_four, pro_five, succrate_five, pro_six, succrate_six, pro_seven, succrate_seven, pro_eight, succrate_eight, pro_nine, succrate_nine, pro_ten, succrate_ten FROM wide_rows
