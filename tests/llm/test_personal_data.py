"""What the random field adds to the patterns, on numbers and addresses made up for the test."""

import random

from carryover.llm import pii_crf


def test_only_other_places_of_a_match_are_added(spark):
    texts = {
        0: "part 1234567890123456 here, and part 1234567890123456 there",  # fails the card rule twice
        1: "card 4111 1111 1111 1111, again 4111.1111.1111.1111",  # a published test number
        2: "mail agent5550123456@example.com or see form 5550123456",
        3: "call +1 (202) 555-0150, later 202/555/0150; order 20255501509",
        4: "host 192.168.100.200 and 192168100200",
    }
    pick = random.Random(1)
    rows = [*texts.items(), *[(i, f"card 4111 1111 1111 1111 and +1 202 555 {pick.randrange(1000, 9999)} by x{i}@example.com") for i in range(100, 200)]]
    found = pii_crf.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    marked = {r.doc_id: [(s.split(":")[0], texts[r.doc_id][slice(*map(int, s.split(":")[1:]))]) for s in r.spans.split(",") if s] for r in found if r.doc_id < 5}
    assert marked[0] == []
    assert marked[1] == [("card", "4111 1111 1111 1111"), ("card", "4111.1111.1111.1111")]
    assert marked[2] == [("email", "agent5550123456@example.com")]
    assert marked[3] == [("phone", "+1 (202) 555-0150"), ("phone", "202/555/0150")]
    assert marked[4] == [("ip", "192.168.100.200")]


def test_a_very_long_list_of_numbers(spark):
    text = "+1 202 555 0150, " + " ".join(str(10**9 + i) for i in range(60_000)) + ", 202-555-0150"
    found = pii_crf.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.spans.count("phone") == 2 and found.n_phone == 1
