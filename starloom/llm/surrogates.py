"""Replacing personal data with surrogates of the same kind and format.

Emails, phone and card numbers, IP addresses, titled names and credentials are
found by pattern.  Each gets a surrogate derived from a secret key: digits stay
digits, vowels stay vowels and consonants consonants of their script and case,
and phone and card numbers keep their country code and a valid check digit.
Names are replaced word by word; the title stays, and so does the last letter,
which in many languages carries the gender.  So "Mrs Anna Smith" and "Mrs. Smith"
still share their surname.

One entity has the same surrogate everywhere, also when written in another case
or with other separators, and two entities never share one: surrogates that
collide are drawn again, with more letters after some draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import join_groups, staged

TITLES = "Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Señor|Señora|Г-н|Г-жа"
CREDENTIAL = r"(?:(?i:password|passwd|secret|token|api_key)\s*[=:]\s*[\"']?)"
#: Each kind starts with the cheapest test that rules out most places of a text; looking back comes after it.
#: An address starts where a run of its letters does, or where the match before ended within one.
PATTERN = "|".join(
    [
        r"(?:\G|(?<![\p{L}\d._%+-]))[\p{L}\d._%+-]++@[\p{L}\d-]+(?:\.[\p{L}\d-]+)*\.\p{L}{2,}",
        r"(?=[pstaPSTA])" + CREDENTIAL + r"[A-Za-z0-9_/+-]{8,}",
        r"(?=AKIA)\b[0-9A-Z]{20}\b",
        r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)",
        r"(?=[3-6])(?<!\d)\d{4}(?:[ -]?\d{4}){3}(?!\d)",
        r"(?=\d)(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
        rf"(?=\p{{Lu}})(?<= )(?:(?<=\b(?:{TITLES})\.? )|(?<=\b(?:{TITLES})\.? \p{{Lu}}\p{{Ll}}{{1,40}} ))\p{{Lu}}\p{{Ll}}+",
    ]
)
#: What stays as it is before and after the part that is replaced.
#: International dialling codes have one digit for North America and Russia, and two or three elsewhere.
COUNTRY_CODE = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
PREFIX = rf"^(?:{CREDENTIAL}|AKIA|{COUNTRY_CODE})"
IS_NAME = r"^\p{L}+$"
SUFFIX = r"(?<=@.{1,200})\.\p{L}+$|(?<=^\p{L}{1,100})\p{L}$"
DIGITS = "0123456789"
#: Vowels and consonants by script.
ALPHABETS = {
    "Latin": ("aeiou", "bcdfghjklmnpqrstvwxyz"),
    "Greek": ("αεηιουω", "βγδζθκλμνξπρστφχψ"),
    "Cyrillic": ("аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ"),
}
#: Draws after which a name or address gets one more letter.
DRAWS_PER_LENGTH = 4
IS_CARD, IS_ADDRESS = r"^[3-6]\d{3}(?:[ -]?\d{4}){3}$", r"^\d+\.\d+\.\d+\.\d+$"


def _identity(value: Column) -> Column:
    """Equal for spellings of one entity: lower case, and numbers without separators."""
    plain = F.lower(value)
    number = value.rlike(r"^\+") | value.rlike(IS_CARD)
    return F.when(number, F.regexp_replace(value, r"[^\d+]", "")).otherwise(plain)


def _pick(alphabet: str, number: Column) -> Column:
    return F.substring(F.lit(alphabet), F.pmod(number, F.lit(len(alphabet))).cast("int") + 1, F.lit(1))


def _letters(value: Column, seed: Column) -> Column:
    """``value`` with each letter and digit drawn anew from its own alphabet by ``seed`` and its place among them."""

    def draw(char: Column, i: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"[^\p{L}\d]", ""))
        number = F.xxhash64(seed, place)
        of = lambda script: F.when(F.lower(char).rlike(f"[{ALPHABETS[script][0]}]"), _pick(ALPHABETS[script][0], number)).otherwise(_pick(ALPHABETS[script][1], number))
        lower = F.when(char.rlike(r"\p{IsGreek}"), of("Greek")).when(char.rlike(r"\p{IsCyrillic}"), of("Cyrillic")).otherwise(of("Latin"))
        letter = F.when(char.rlike(r"\p{Lu}"), F.upper(lower)).otherwise(lower)
        return F.when(char.rlike(r"\d"), _pick(DIGITS, number)).when(char.rlike(r"\p{L}"), letter).otherwise(char)

    return F.array_join(F.transform(F.split(value, ""), draw), "")


def _with_check_digit(card: Column) -> Column:
    """The card number with its last digit set so that the Luhn sum holds."""
    digits = F.split(F.regexp_replace(card, r"\D", ""), "")
    values = F.transform(F.slice(digits, 1, F.size(digits) - 1), lambda x, i: F.when(i % 2 == 0, 2 * x.cast("int") - F.when(x.cast("int") > 4, 9).otherwise(0)).otherwise(x.cast("int")))
    total = F.aggregate(values, F.lit(0), lambda a, x: a + x)
    return F.concat(F.substring(card, F.lit(1), F.length(card) - 1), F.pmod(10 - total % 10, F.lit(10)).cast("string"))


def surrogate(value: Column, key: str) -> Column:
    """The replacement of ``value``, drawn from the key and the columns ``identity`` and ``draw`` of its entity."""
    seed = F.xxhash64(F.lit(key), "identity", "draw")
    prefix, suffix = F.regexp_extract(value, PREFIX, 0), F.regexp_extract(value, SUFFIX, 0)
    body = F.substring(value, F.length(prefix) + 1, F.length(value) - F.length(prefix) - F.length(suffix))
    more = F.repeat(F.lit("an"), F.floor(F.col("draw") / DRAWS_PER_LENGTH).cast("int"))
    longer = F.when(value.rlike(IS_NAME), F.concat(body, more)).when(value.contains("@"), F.concat(more, body)).otherwise(body)
    drawn = F.concat(prefix, _letters(longer, seed), suffix)
    octet = lambda i: F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(254)) + 1
    first = F.concat(F.substring(value, 1, 1), F.substring(drawn, F.lit(2), F.length(drawn)))
    return F.when(value.rlike(IS_ADDRESS), F.concat_ws(".", F.lit("10"), octet(1), octet(2), octet(3))).when(
        value.rlike(IS_CARD), _with_check_digit(first)
    ).otherwise(drawn)


def _shared(rows: DataFrame) -> DataFrame:
    """``rows`` over all cores: drawing takes long for a table that is small enough to lie in one file."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def _draws(values: DataFrame, key: str) -> DataFrame:
    """``identity, draw``: which draw gives each entity a surrogate that no other entity has or is."""
    known = staged(values.groupBy("identity").agg(F.min("value").alias("spelling")), "surrogates")
    settled = None
    open_draws = known.withColumn("draw", F.lit(0))
    while True:
        tried = staged(_shared(open_draws).withColumn("result", _identity(surrogate(F.col("spelling"), key))), "surrogates")
        rivals = tried.select("result", F.struct(F.lit(1).alias("late"), "identity").alias("owner")).unionByName(
            known.select(F.col("identity").alias("result"), F.struct(F.lit(0).alias("late"), "identity").alias("owner"))
        )
        if settled is not None:
            rivals = rivals.unionByName(settled.select("result", F.struct(F.lit(0).alias("late"), "identity").alias("owner")))
        owners = rivals.groupBy("result").agg(F.min("owner").alias("owner"))
        judged = staged(tried.join(owners, "result").withColumn("won", (F.col("owner.late") == 1) & (F.col("owner.identity") == F.col("identity"))), "surrogates")
        won = judged.where("won").select("identity", "draw", "result")
        settled = won if settled is None else settled.unionByName(won)
        open_draws = judged.where(~F.col("won")).select("identity", "spelling", (F.col("draw") + 1).alias("draw"))
        if open_draws.isEmpty():
            return settled.select("identity", "draw")


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_replaced`` (long).

    Texts without personal data, NULL and empty ones are unchanged.  All other
    columns and repeated rows stay; a column named ``n_replaced`` is replaced.
    An empty table stays empty.  The same ``key`` gives the same surrogates as
    long as no other entities collide.
    """
    columns = [c for c in docs.columns if c != "n_replaced"]
    rows = docs.select(F.struct(*columns).alias("doc"), F.col(text).alias("text"))
    found = F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))
    hit = F.coalesce(F.col("text").rlike(PATTERN), F.lit(False))
    with_data = staged(
        rows.where(hit).select("doc", found.alias("found"), F.split("text", PATTERN, -1).alias("between"), F.monotonically_increasing_id().alias("row")),
        "surrogates",
    )
    mentions = with_data.select("row", F.posexplode("found").alias("place", "value"))
    values = staged(mentions.groupBy("value").agg(F.count(F.lit(1)).alias("mentions")).withColumn("identity", _identity(F.col("value"))), "surrogates")
    drawn = values.join(_draws(values, key), "identity")
    replaced = staged(_shared(drawn).select("value", "mentions", surrogate(F.col("value"), key).alias("new")), "surrogates")
    per_row = join_groups(mentions, replaced, "value", "mentions", with_data.count()).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("place", "new"))).alias("drawn")
    )
    joined = F.array_join(F.zip_with("between", "drawn.new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = with_data.join(per_row, "row").select(F.col("doc").withField(f"`{text}`", joined).alias("doc"), F.size("found").cast("long").alias("n_replaced"))
    same = rows.where(~hit).select("doc", F.lit(0).cast("long").alias("n_replaced"))
    return same.unionByName(changed).select("doc.*", "n_replaced")
