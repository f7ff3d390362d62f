import re
from datetime import date

import pytest

from obsflow.llm import jobs
from obsflow.llm.pseudonyms import pseudonymise

# All names, numbers and credentials below are made up for the tests.


def luhn(digits):
    d = [int(x) for x in re.sub(r"\D", "", digits)[::-1]]
    return (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10


def changed(spark, texts, key="k1"):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    return [r.text for r in pseudonymise(rows, key).orderBy("doc_id").collect()]


def shape(text):
    return re.sub("[0-9]", "9", text)


def test_formats_stay_and_values_change(spark):
    values = ["4111 1111 1111 1111", "4041894974608795", "+1 (988) 555-2485", "988-555-2485", "078-05-1120",
              "2021-02-28", "31.12.1999", "29/02/2020", "+49 30 123456"]
    got = changed(spark, [f"a {v}, b" for v in values])
    for value, text in zip(values, got):
        assert shape(text) == shape(f"a {value}, b") and value not in text
        if len(re.sub(r"\D", "", value)) == 16:
            assert luhn(text) == luhn(value) == 0
    assert date.fromisoformat(got[5][2:12]) and re.search(r"\+1 \(", got[2])


def test_cards_beside_other_numbers(spark):
    card = "4111 1111 1111 1111"
    texts = [f"{card} 123", f"{card} 12/27", f"2 {card}", f"x 2027 {card} 1227", f"12 34 56 78 90 {card}-7",
             f"{card} {card}", f"no. 12 {card} 988-555-2485", f"{card}, {card} 03/04/1984", f"{card} 12th", card]
    got = changed(spark, texts)
    hidden = got[-1]
    assert hidden != card and luhn(hidden) == 0
    assert got[:6] == [t.replace(card, hidden) for t in texts[:6]] and got[8] == f"{hidden} 12th"
    assert got[6].startswith(f"no. 12 {hidden} ") and "555-2485" not in got[6]
    assert got[7].startswith(f"{hidden}, {hidden} ") and "03/04/1984" not in got[7]
    others = ["3782 822463 10005", "4111111111111111", "6212 3456 7890 1234 007"]
    for value, text in zip(others, changed(spark, [f"7 {v} 55" for v in others])):
        assert value not in text and shape(text) == shape(f"7 {value} 55") and text[:2] + text[-3:] == "7  55"


def test_numbers_before_other_formats(spark):
    for value, text in zip(values := ["988-555-2485", "078-05-1120", "2021-02-28"], changed(spark, [f"123456 {v}" for v in values])):
        assert text.startswith("123456 ") and value not in text


def test_equal_values_stay_linked(spark):
    text = "mail ann.b@mail.example.org or 10.200.3.44; 10.200.3.44 password=abc123def456ghi7 end"
    one, two = changed(spark, [text, "x ann.b@mail.example.org"])
    address = re.search(r"or ([\d.]+); ([\d.]+) ", one)
    assert address[1] == address[2] != "10.200.3.44" and all(int(x) < 256 for x in address[1].split("."))
    assert re.search(r"\w+@mail.example.org", one)[0] == two[2:] and "ann.b" not in one + two
    assert "abc123def456ghi7" not in one and one.startswith("mail ") and one.endswith(" end")
    assert changed(spark, [text], "k2")[0] != one


def test_permutation_within_the_format(spark):
    values = [f"555-01-{i:04d}" for i in range(3000)]
    got = changed(spark, [" ".join(values)])[0].split(" ")
    assert len(set(got)) == 3000 and all(re.fullmatch(r"\d{3}-\d\d-\d{4}", x) for x in got)
    days = [date.fromordinal(date(1990, 1, 1).toordinal() + i).isoformat() for i in range(3000)]
    moved = changed(spark, [" ".join(days)])[0].split(" ")
    assert len({date.fromisoformat(x) for x in moved}) == 3000


def test_month_first_dates(spark):
    days = [date.fromordinal(date(1984, 1, 1).toordinal() + i) for i in range(1500)]
    values = [d.strftime("%m/%d/%Y") for d in days if d.day > 12] + [d.strftime("%d/%m/%Y") for d in days]
    got = changed(spark, [" ".join(values), "born 03/25/1984, 03.25.1984"])
    moved = got[0].split(" ")
    assert len(set(moved)) == len(values) and sum(a == b for a, b in zip(values, moved)) < 5
    assert all((int(x[:2]) <= 12 < int(x[3:5])) == (int(v[3:5]) > 12) for v, x in zip(values, moved))
    assert "03/25/1984" not in got[1] and "03.25.1984" not in got[1] and shape(got[1]) == "born 99/99/9999, 99.99.9999"


def test_key_is_needed_and_hidden(spark, capsys):
    rows = spark.createDataFrame([(1, "988-555-2485", "x"), (1, "988-555-2485", "x"), (2, None, None)], "doc_id int, text string, key string")
    hidden = pseudonymise(rows, "hush'hush")
    hidden.explain("extended")
    assert "hush" not in capsys.readouterr().out
    one, two, none = hidden.orderBy("doc_id").collect()
    assert one == two and one.text != "988-555-2485" and one.key == "x" and tuple(none) == (2, None, None)
    assert pseudonymise(rows.limit(0), "k").columns == rows.columns and pseudonymise(rows.limit(0), "k").count() == 0
    with pytest.raises(ValueError):
        pseudonymise(rows, "")


def test_random_key_lasts_as_long_as_the_application(spark):
    assert jobs.pseudonym_key(spark) == jobs.pseudonym_key(spark) and len(jobs.pseudonym_key(spark)) == 64


def test_other_text_stays(spark):
    texts = ["", None, "no data here, 42 of 1,000 at 3.14", "4111111111111112 fails its check", "2021-02-30", "31/02/2021", "13/13/2021", "999.1.1.1",
             "version 1.2.3.4.5", "x" * 100000 + " é\n", "@ a@b 12:30", "build 20240101 id_4111111111111111"]
    assert changed(spark, texts) == texts
