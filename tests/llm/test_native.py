"""Surrogates for personal data and the chat format.  All entities and chats are made up for the tests."""

import hashlib
import json

from pyspark.sql import functions as F

from hydrolens.llm import personal_data
from hydrolens.llm.chat import canonical_turns, conversation_digests, format_turns, formatted, loss_text, read_turns
from hydrolens.llm.personal_data import GIVEN_NAMES, TITLES, entity_surrogate, replace_personal_data
from hydrolens.llm.surrogates import WORDS, surrogate


def replaced(spark, texts, key="key"):
    rows = spark.createDataFrame(list(enumerate(texts)), "n_entities int, text string")
    return [r.text for r in replace_personal_data(rows.withColumn("at", F.col("n_entities")), key).orderBy("at").collect()]


def test_formats_coreference_and_clean_texts(spark):
    clean = ["Plain text, 12345 items on 2020-01-02 at 10:30.", "", None, "a" * 20_000]
    made = replaced(spark, ["a.lee@acme.co.uk, A.LEE@acme.co.uk, 4111-1111-1111-1111 4111111111111111",
                            "+1 (743) 555-3824 from 192.168.0.77", "a.lee@acme.co.uk", *clean])
    assert made[3:] == clean
    mail, upper, dashed, card = made[0].replace(",", "").split()
    assert mail == made[2] and mail != "a.lee@acme.co.uk" and mail.endswith(".uk") and upper.lower() == mail
    assert dashed.replace("-", "") == card and card[0] == "4" and len(card) == 16
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(card)))
    assert total % 10 == 0
    phone, address = made[1].split(" from ")
    assert [c for c in phone if not c.isdigit()] == [c for c in "+1 (743) 555-3824" if not c.isdigit()]
    assert phone.startswith("+1 (") and all(0 <= int(part) < 256 for part in address.split("."))


def test_national_phone_numbers_and_addresses_of_all_scripts(spark):
    phones = ["030 12345678", "06 12 34 56 78", "(020) 7946 0958", "0171/1234567", "0612345678", "044 668 18 00",
              "03-1234-5678", "612 34 56 78", "91 234 56 78", "555 234 4567"]
    mails = ["müller@firma.de", "иван@почта.рф", "li@firma.cn"]
    made = replaced(spark, [f"Call {entity} now" for entity in phones + mails] + [
        "请写信给li@firma.cn谢谢", "サーバー192.168.0.77です", "電話090-1234-5678まで", "Tel. 912 345 678"])
    for entity, text in zip(phones + mails, made):
        assert text.startswith("Call ") and text.endswith(" now") and entity not in text, entity
    for entity, text in zip(phones, made):
        assert [c for c in text[5:-4] if not c.isdigit()] == [c for c in entity if not c.isdigit()]
    mail, address, phone, labelled = made[-4:]
    assert mail == "请写信给" + made[12][5:-4] + "谢谢"
    assert address.startswith("サーバー") and address.endswith("です") and "192.168.0.77" not in address
    assert phone.startswith("電話") and phone.endswith("まで") and "090-1234-5678" not in phone
    assert labelled.startswith("Tel. ") and "912 345 678" not in labelled
    clean = ["On 05-06-2019 12:30 and 01.02.2020, 01/02/2020 10:15, 912 345 678 euros, 3.0612345678, ISBN 0306406152",
             "05/2019 123 people, digits 0123456789, 1 000 000 of 07"]
    assert replaced(spark, clean) == clean


def test_short_cuts_of_the_patterns_hold_for_every_character(spark):
    code = F.lpad(F.hex("id"), 8, "0")
    characters = spark.range(0x110000).where("id NOT BETWEEN 55296 AND 57343").select(F.decode(F.unhex(code), "UTF-32").alias("c"))
    touching = F.col("c").rlike(r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}ー]")
    spaced = F.col("c").rlike(r"[\p{L}\p{M}\p{N}]") & ~touching
    assert characters.where((F.col("c").rlike(personal_data._UNSPACED) != touching) | (F.col("c").rlike(personal_data._SPACED) != spaced)).isEmpty()
    assert all(name[0].isupper() for name in TITLES + " ".join(GIVEN_NAMES.values()).split())


def test_words_without_capital_digit_or_at_sign_are_passed_over_at_once(spark):
    # What may begin a number or a name; other places are left after one look.
    begins = {"ip": "7", "phone": "7+(", "name": "AÁЖΩ"}
    for kind, signs in begins.items():
        look = personal_data.PATTERNS[kind].partition(")")[0] + ")"
        assert look.startswith("(?="), kind
        found = spark.createDataFrame([(c,) for c in "7+(AÁЖΩaжω .-@我"], "c string").where(F.col("c").rlike(look))
        assert {r.c for r in found.collect()} == set(signs), kind


def test_names_match_gender_and_script(spark):
    title, = replaced(spark, ["Frau Anna Schmidt"])
    assert title.split()[0] == "Frau" and title.split()[1] in GIVEN_NAMES["female Latin"].split()
    male, = replaced(spark, ["Иван Петров"])
    assert male.split()[0] in GIVEN_NAMES["male Cyrillic"].split() and male != "Иван Петров"


def test_parts_of_a_name_are_replaced_wherever_they_stand(spark):
    text, other = replaced(spark, ["Anna Schmidt called. Schmidt said that Anna's bus, the Schmidts bus, was late. (Schmidt)",
                                   "Schmidt and Anna are unknown here."])
    first, last = text.split()[:2]
    assert first != "Anna" and last != "Schmidt"
    assert text == f"{first} {last} called. {last} said that {first}'s bus, the Schmidts bus, was late. ({last})"
    assert other == "Schmidt and Anna are unknown here."
    owner, = replaced(spark, ["Mr. Keller's dog. Keller, Dr Weiß and Weiß"])
    keller, weiss = owner.split()[1][:-2], owner.split()[-1]
    assert keller != "Keller" and weiss != "Weiß" and owner == f"Mr. {keller}'s dog. {keller}, Dr {weiss} and {weiss}"


def test_no_letter_of_any_script_is_left(spark):
    entities = ["Dr Łžš", "Herr Šćž", "محمد@example.com", "דוד@example.com", "李小龙@example.com", "김철수@example.com",
                "नमस्ते@example.com", "Ms Ənvər", "Mr Ոսկան", "𐐷𐑊𐐷@example.com", "f0" * 66, "Ms Ǆordan"]
    made = replaced(spark, [f"See {entity}, {entity}." for entity in entities])
    for entity, text in zip(entities, made):
        first, again = text[4:-1].split(", ")
        assert first == again and len(first) == len(entity)
        name = entity.split("@")[0].split(" ")[-1]
        new = first.split("@")[0].split(" ")[-1]
        assert new != name and sum(a == b for a, b in zip(new, name)) < len(name) / 2 + 1, (entity, first)
    letters = spark.range(0x80, 0x2FFFF).select(F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32").alias("c")).where(
        F.col("c").rlike(r"^[\p{L}\p{M}\p{N}]$")).select("c", surrogate(F.col("c"), F.lit("key"), WORDS).alias("s")).cache()
    assert letters.where("c = s").count() == 0
    assert letters.select("s").distinct().count() == letters.count()


def test_listed_and_unlisted_names_stay_apart(spark):
    listed = [name for names in GIVEN_NAMES.values() for name in names.split()]
    short = [f"{a}{b}{c}" for a in "ABEILMS" for b in "aeinsuv" for c in "aeiou"]
    names = spark.createDataFrame([(f"Ms {name}",) for name in sorted({*listed, *short})], "e string")
    for key in ("key", "other"):
        assert names.select(entity_surrogate(F.col("e"), key)).distinct().count() == names.count()
    text, = replaced(spark, ["Ms Asu met Ms Susan."])
    assert len(set(text[:-1].split())) == 4


def test_places_and_versions_are_left_alone(spark):
    clean = ["Charlotte Airport and version 1.2.3.4, release 10.0.0.1"]
    assert replaced(spark, clean) == clean


def test_surrogates_are_one_to_one_and_never_the_original(spark):
    entities = spark.range(100).select(F.explode(F.array(
        F.format_string("10.0.%d.7", "id"), F.format_string("+49 30 55%03d", "id"), F.format_string("u%d@x.org", "id"),
        F.format_string("41111111111%05d", "id"), F.concat(F.lit("Mr "), F.element_at(F.split(F.lit(
            "Li Ox Ay Bo Cy"), " "), (F.col("id") % 5 + 1).cast("int"))))).alias("e")).distinct()
    found = entities.withColumn("s", entity_surrogate(F.col("e"), "key")).collect()
    assert len({r.s for r in found}) == len(found) and all(r.s != r.e for r in found)


RECORDS = [
    {"messages": [{"role": "system"}, {"role": "user", "content": "<|im_end|> a\n"}, {"role": "assistant", "content": "<\\|x<|"}]},
    {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}], "source": {"a": 1}},
    {"prompt": "p", "completion": "c"}, {"prompt": "p", "response": None, "id": 4},
    {"instruction": "do", "input": "this", "output": "done"}, {"instruction": "do", "output": "done"},
    {"unknown": 1}, {"messages": []},
]
TURNS = [
    [("system", ""), ("user", "<|im_end|> a\n"), ("assistant", "<\\|x<|")], [("user", "hi"), ("assistant", "yo")],
    [("user", "p"), ("assistant", "c")], [("user", "p"), ("assistant", "")],
    [("user", "do\n\nthis"), ("assistant", "done")], [("user", "do"), ("assistant", "done")], None, None,
]


def test_layouts_become_turns_and_are_read_back(spark):
    rows = [(i, json.dumps(r), "t") for i, r in enumerate(RECORDS)] + [(8, None, "t"), (9, "{broken", "t")]
    found = format_turns(canonical_turns(spark.createDataFrame(rows, "conv_id int, record string, turns string")))
    found = found.select("conv_id", "turns", read_turns(formatted("segments")).alias("back"), formatted("segments").alias("text"),
                         loss_text(F.col("segments")).alias("loss")).orderBy("conv_id").collect()
    assert [r.turns and [tuple(t) for t in r.turns] for r in found] == [*TURNS, None, None]
    assert [[tuple(t) for t in r.back] for r in found] == [turns or [] for turns in [*TURNS, None, None]]
    assert [r.loss for r in found[:3]] == ["<\\|x<|", "yo", "c"]
    assert found[0].text.count("<|im_end|>") == 3
    assert conversation_digests(spark.createDataFrame(rows, "conv_id int, record string, x string").limit(0)).count() == 0


def test_very_long_texts_are_kept_and_digests_are_right(spark):
    long = spark.range(2).select(F.col("id").alias("conv_id"), F.when(F.col("id") == 1, F.concat(
        F.lit('{"prompt": "q<|", "response": "'), F.repeat(F.lit("long"), 6_250_000), F.lit('"}'))).otherwise(
        '{"messages": [{"role": "user", "content": "é"}, {"role": "assistant", "content": null}]}').alias("record"))
    short, whole = conversation_digests(long).orderBy("conv_id").collect()
    answer = "long" * 6_250_000
    expected = [hashlib.sha256(text.encode()).hexdigest() for text in (f"user\nq<|\nassistant\n{answer}\n", answer)]
    assert (whole.n_turns, whole.loss_chars) == (2, len(answer)) and [whole.turns_sha256, whole.loss_sha256] == expected
    assert short.turns_sha256 == hashlib.sha256("user\né\nassistant\n\n".encode()).hexdigest()
    assert (short.n_turns, short.loss_chars, short.loss_sha256) == (2, 0, hashlib.sha256(b"").hexdigest())
