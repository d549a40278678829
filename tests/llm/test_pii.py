"""Account numbers within ordinary text."""

from clipwatch.llm import pii


def test_account_numbers_end_where_the_number_does(spark):
    """The account numbers are the usual made-up examples; the last has a digit too many."""
    number, spaced = "DE89370400440532013000", "DE89 3704 0044 0532 0130 00"
    texts = [f"{n}{after}" for n in (number, spaced) for after in (" BIC COBADEFF", " 12.50", " The rest", " 7 days", ", paid", "")]
    texts += ["NO9386011117947 A", "MT84MALT011000012345MTLCAST001S 5", number + "0"]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.more if s.kind == "iban"] for r in found.collect()}
    expected = [[number]] * 6 + [[spaced]] * 6 + [["NO9386011117947"], ["MT84MALT011000012345MTLCAST001S"], []]
    assert spans == dict(enumerate(expected))
