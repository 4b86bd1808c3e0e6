from stocklake.plans.roster import messages


def test_an_odd_person_spoils_only_its_own_fields(spark):
    # made-up response
    df = spark.createDataFrame([(1, '{"number": 2, "people": ["Bob", {"craft": "X", "name": "Ann"}]}', None)],
                               "request_id long, payload string, error string")
    got = [(r.number, r.craft, r.name) for r in messages(df).collect()]
    assert got == [(2, None, None), (2, "X", "Ann")]


def test_text_that_reads_like_a_person_is_none(spark):
    """A made-up payload whose list also holds text, a number, a list and null."""
    payload = r'{"number": 9, "people": ["{\"craft\": \"ISS\", \"name\": \"Ada\"}", {"craft": "ISS", "name": "Bo"}, 3, [{"name": "Cy"}], null, {"name": null}]}'
    rows = spark.createDataFrame([(1, payload, None)], "request_id long, payload string, error string")
    assert [(r.number, r.craft, r.name) for r in messages(rows).collect()] == [
        (9, None, None), (9, "ISS", "Bo"), (9, None, None), (9, None, None), (9, None, None), (9, None, None)]
