"""Personal data replaced by keyed surrogates of the same type and form.

The surrogate of a value follows from the value and a secret key alone, so every
mention of a person or address changes alike in all texts and runs. Digits become
digits and letters letters of the same case; card and account numbers keep valid check
digits, and numbers of their length without one stay as they are. Names keep their title's
gender, their script and their parts: "Mr A. Smith" and "Mr Smith" still share a surname.
Values whose surrogates would meet are drawn again.

People are found by a title, a common given name before a surname, or words such as
"my name is". Every other mention of a name found in a text is replaced there too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.storage import stored

MALE = ("Mr", "Herr", "Monsieur", "Señor", "господин")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "госпожа")
EITHER = ("Mx", "Dr", "Prof")
#: Common given names that are no everyday words, so that a capitalised word after them is a surname.
MEN = tuple("""Adam Ahmed Alan Albert Alejandro Alessandro Alexander Ali Andrea Andreas Andrew Anthony Antoine Antonio Arthur
Benjamin Bernd Brian Carlos Charles Christoph Christopher Daniel David Dennis Diego Dieter Dmitry Donald Edward Enrique Eric
Fernando Francesco Francisco François Friedrich Gary George Giovanni Giuseppe Gregory Hans Heinrich Henry Hugo Ivan Jacob
James Jan Jason Javier Jean Jeffrey Jens Jerry Joachim Johannes John Jonathan Jorge José Joseph Joshua Juan Jürgen Justin
Karl Kenneth Kevin Klaus Larry Lars Laurent Louis Luca Luis Manuel Marco Marcel Mario Martin Matthew Matthias Michael Michel
Miguel Mohamed Mohammed Muhammad Nicholas Nicolas Oliver Pablo Patrick Paul Pedro Peter Philip Philippe Pierre Rafael Ralph
Raymond Richard Robert Roberto Roger Ronald Ryan Samuel Scott Sebastian Sergey Stefan Stephen Steven Thomas Timothy Tobias
Uwe Vincent Vladimir Walter Werner William Wolfgang Александр Алексей Андрей Борис Виктор Владимир Дмитрий Иван Игорь
Михаил Николай Олег Павел Пётр Сергей Юрий""".split())
WOMEN = tuple("""Aisha Alexandra Alice Amanda Amy Ana Angela Anita Anja Anna Anne Ashley Barbara Beatrice Brenda Brigitte Camille
Carmen Carol Caroline Catherine Charlotte Christina Christine Claire Claudia Cynthia Deborah Denise Diana Donna Dorothy
Elena Elisabeth Elizabeth Emily Emma Eva Fatima Françoise Gabriele Helen Helga Ingrid Irina Isabel Isabelle Jane Janet
Jennifer Jessica Joan Julia Julie Karen Katharina Katherine Kathleen Kimberly Laura Linda Lisa Lucia Margaret Maria María
Marie Martha Mary Melissa Michelle Monica Monika Nancy Natalia Nathalie Nicole Olga Olivia Pamela Patricia Petra Rachel
Rebecca Renate Rosa Ruth Samantha Sandra Sara Sarah Sharon Silvia Sofia Sophie Stephanie Susan Susanne Svetlana Sylvie Tatiana
Teresa Theresa Ursula Valentina Virginia Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия""".split())
#: Words before a name that has neither a title nor a common given name.
CUES = ("[Mm]y name is", "[Mm]ein Name ist", "[Ii]ch heiße", "[Jj]e m['’]appelle", "[Mm]e llamo", "[Мм]еня зовут", "[Rr]egards,?",
        "[Ss]incerely,?", "[Gg]rüßen?,?", "[Ss]igned(?: by|:)?", "(?:[Ff]ull )?[Nn]ame:", "[Aa]uthor:", "[Cc]ontact:", "From:", "To:")
#: Capitalised words that follow names and titles without being names.
_OTHER = ("The|This|That|These|You|Your|We|Our|He|His|She|Her|It|Its|They|Their|And|But|Or|In|On|At|To|As|If|When|While|"
          "President|Speaker|Chairman|Chair|Minister|Secretary|Ambassador")
# A possessive 's is no part of a name; an initial is.
_WORD = rf"(?!(?:{_OTHER})(?!\p{{L}}))\p{{Lu}}(?=['’-]?\p{{L}})\p{{L}}*(?:['’-](?!s(?!\p{{L}}))\p{{L}}+){{0,3}}"
_INITIAL = r"\p{Lu}\."
_NAME = rf"(?:{_INITIAL} ){{0,2}}{_WORD}"
_TITLES = "|".join(MALE + FEMALE + EITHER)
_GIVEN = "|".join(MEN + WOMEN + tuple(map(str.upper, MEN + WOMEN)))
#: Words before ten digits without a break that make them a phone number.
_CALLS = r"(?i:call|phone|tel|telephone|mobile|cell|fax|text|dial|ring|number|whatsapp|contact)"
#: Patterns by kind; earlier kinds win where two could match.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    # Global, link-local and private addresses.
    "ip6": r"(?=[23fF])(?<![\p{L}\p{N}:.])(?:[23][0-9A-Fa-f]{3}|[fF](?:[eE]80|[cCdD][0-9A-Fa-f]{2}))(?:::?[0-9A-Fa-f]{1,4}){2,7}(?:::)?(?![\p{L}\p{N}:])",
    "iban": r"(?=[A-Z]{2}[0-9]{2})(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])",
    "social": r"(?=[0-9]{3}-)(?<![\p{L}\p{N}-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\p{L}\p{N}-])",
    "phone": r"(?=[0-9+(])(?:" + "|".join((
        # With a country code: any grouping.
        r"(?<![\p{L}\p{N}+])(?<![0-9][.,])(?:\+|00)[1-9](?:[ ./()-]{0,3}[0-9]){6,14}(?![0-9])",
        r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\)|[0-9]{2,5})[ .-][0-9]{3,4}(?:[ .-]?[0-9]{2,4}){1,3}(?![0-9])",
        # In pairs, or ten digits and more without a break; without a leading zero only after a word that tells.
        r"(?<![\p{L}\p{N}+.,-])(?<![0-9] )0[1-9](?:[ .-][0-9]{2}){4}(?![ .-]?[0-9])",
        r"(?<![\p{L}\p{N}+.,_-])(?:0[1-9][0-9]{8,10}|"
        rf"(?=[2-9][0-9]{{9}})(?<={_CALLS}(?: (?:me|us))?(?: (?:at|on|is))?[ .:]{{1,3}})[2-9][0-9]{{9}})(?![\p{{L}}\p{{N}}_])")) + ")",
    "person": "|".join((
        rf"(?<!\p{{L}})(?:{_TITLES})\.? {_NAME}(?: {_NAME}){{0,2}}",
        rf"(?<!\p{{L}})(?=\p{{Lu}}\p{{L}}+ \p{{Lu}})(?:{_GIVEN})(?: {_NAME}){{1,2}}",
        rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{'|'.join(CUES)})\s{{1,3}}){_NAME}(?: {_NAME}){{1,2}}")),
}
ANY = "|".join(PATTERNS.values())

_LATIN = ("ba", "be", "bo", "da", "de", "do", "fa", "fe", "ga", "go", "ka", "ke", "la", "le", "lo", "ma",
          "me", "mo", "na", "ne", "no", "pa", "pe", "ra", "re", "ro", "sa", "se", "ta", "te", "va", "vo")
_CYRILLIC = ("ба", "бе", "бо", "да", "де", "до", "фа", "фе", "га", "го", "ка", "ке", "ла", "ле", "ло", "ма",
             "ме", "мо", "на", "не", "но", "па", "пе", "ра", "ре", "ро", "са", "се", "та", "те", "ва", "во")
#: Endings of given names and surnames by gender: men's, women's, either.
_ENDINGS = {"latin": ("n", "la", "r"), "cyrillic": ("н", "на", "р")}


def _kind(match: Column) -> Column:
    """The kind of a match, told from its own form; ``other`` if its check digits are wrong."""
    is_a = lambda kind: match.rlike(f"^{PATTERNS[kind]}$")
    return (F.when(match.contains("@"), "email").when(is_a("ip6"), "ip6")
            .when(is_a("iban"), F.when(_remainder_97(match) == 1, "iban").otherwise("other"))
            .when(match.rlike(r"^\p{L}"), "person").when(is_a("ip"), "ip")
            .when(is_a("card"), F.when(_check_sum(match) == 0, "card").otherwise("other"))
            .when(is_a("social"), "social").otherwise("phone"))


def _stream(key: Column, kind: Column, value: Column, attempt: Column) -> Column:
    """32 pseudo-random bytes as hex digits."""
    return F.sha2(F.concat_ws("\x1f", key, kind, attempt.cast("string"), F.lower(value)), 256)


def _byte(stream: Column, i: Column) -> Column:
    return F.conv(F.substring(stream, F.pmod(i, F.lit(32)) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _same_form(value: Column, stream: Column, keep: Column) -> Column:
    """``value`` with letters and digits after the first ``keep`` characters replaced in kind."""
    def drawn(alphabet: str, i: Column) -> Column:
        return F.substring(F.lit(alphabet), F.pmod(_byte(stream, i), F.lit(len(alphabet))) + 1, F.lit(1))

    def change(c: Column, i: Column) -> Column:
        return (F.when(i < keep, c).when(c.rlike("[0-9]"), drawn("0123456789", i))
                .when(c.rlike(r"\p{IsCyrillic}"), drawn("абвгдежзиклмнопрст", i))
                .when(c.rlike(r"\p{Lu}"), drawn("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i))
                .when(c.rlike(r"\p{L}"), drawn("abcdefghijklmnopqrstuvwxyz", i)).otherwise(c))
    return F.array_join(F.transform(F.split(value, ""), change), "")


def _check_sum(number: Column) -> Column:
    """The Luhn sum modulo 10 of the digits in ``number``."""
    digits = F.reverse(F.split(F.regexp_replace(number, "[^0-9]", ""), ""))
    double = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    return F.pmod(F.aggregate(F.transform(F.filter(digits, lambda d: d != ""), lambda d, i: F.when(
        i % 2 == 1, double(d.cast("int"))).otherwise(d.cast("int"))), F.lit(0), lambda a, b: a + b), F.lit(10))


def _remainder_97(account: Column) -> Column:
    """An account number's remainder by 97, letters counting from 10; 1 if its check digits are right."""
    compact = F.replace(account, F.lit(" "), F.lit(""))
    places = F.split(F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4)), "")
    return F.aggregate(F.filter(places, lambda c: c != ""), F.lit(0), lambda rest, c: F.when(
        c.rlike("[0-9]"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))


def _name_word(kind: Column, word: Column, stream: Column) -> Column:
    """An invented name of the word's script; the kind's last letter is the gender."""
    def built(syllables: tuple[str, ...], endings: tuple[str, ...]) -> Column:
        table = F.array(*map(F.lit, syllables))
        parts = [F.element_at(table, F.pmod(_byte(stream, F.lit(i)), F.lit(len(syllables))) + 1) for i in range(4)]
        end = F.when(kind.endswith("m"), endings[0]).when(kind.endswith("f"), endings[1]).otherwise(endings[2])
        return F.initcap(F.concat(*parts, end))
    made = F.when(word.rlike(r"\p{IsCyrillic}"), built(_CYRILLIC, _ENDINGS["cyrillic"])).otherwise(
        built(_LATIN, _ENDINGS["latin"]))
    return F.when(word == F.upper(word), F.upper(made)).otherwise(made)


def surrogate(key: Column, kind: Column, value: Column, attempt: Column) -> Column:
    """The surrogate of one unit: an address, a number, or one word of a name."""
    stream = _stream(key, kind, value, attempt)
    domain = F.substring_index(value, "@", -1)
    top = F.concat(F.lit("."), F.substring_index(domain, ".", -1))
    host = F.substring(domain, F.lit(1), F.length(domain) - F.length(top))
    email = F.concat(_same_form(F.substring_index(value, "@", 1), stream, F.lit(0)), F.lit("@"),
                     _same_form(host, _stream(key, F.lit("domain"), domain, F.lit(0)), F.lit(0)), top)
    # 240.0.0.0/4 belongs to nobody.
    ip = F.concat_ws(".", (_byte(stream, F.lit(0)) % 16 + 240).cast("string"),
                     *[_byte(stream, F.lit(i)).cast("string") for i in (1, 2, 3)])
    drawn = _same_form(value, stream, F.lit(1))
    zeroed = F.concat(F.substring(drawn, F.lit(1), F.length(drawn) - 1), F.lit("0"))
    card = F.concat(F.substring(drawn, F.lit(1), F.length(drawn) - 1),
                    F.pmod(_check_sum(value) - _check_sum(zeroed), F.lit(10)).cast("string"))
    other_account = F.concat(F.substring(value, 1, 2), F.lit("00"), F.substring(
        _same_form(value, stream, F.lit(4)), F.lit(5), F.length(value)))
    iban = F.concat(F.substring(value, 1, 2), F.lpad((98 - _remainder_97(other_account)).cast("string"), 2, "0"),
                    F.substring(other_account, F.lit(5), F.length(value)))
    # 2001:db8::/32 is for examples.
    ip6 = F.concat(F.lit("2001:db8"), *[F.concat(F.lit(":"), F.substring(stream, 4 * i + 1, 4)) for i in range(6)])
    phone = _same_form(value, stream, F.length(F.regexp_extract(value, r"^\+[0-9]{1,3}", 0)))
    return (F.when(kind == "other", value).when(kind == "email", email).when(kind == "ip", ip).when(kind == "card", card)
            .when(kind == "iban", iban).when(kind == "ip6", ip6).when(kind == "social", _same_form(value, stream, F.lit(0)))
            .when(kind == "phone", phone).when(kind == "initial", _same_form(value, stream, F.lit(0)))
            .otherwise(_name_word(kind, value, stream)))


def _titled(match: Column) -> Column:
    return match.rlike(rf"^(?:{_TITLES})\.? ")


def _names(match: Column) -> Column:
    """``kind`` and ``value`` of each word of a person's name, told from this mention alone."""
    words = F.split(match, " ")
    title = F.when(_titled(match), F.regexp_replace(F.get(words, 0), r"\.", ""))
    names = F.when(title.isNotNull(), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))).otherwise(words)
    gender = F.when(title.isin(*MALE), "m").when(title.isin(*FEMALE), "f").otherwise("x")

    def given(word: Column) -> Column:
        # A common given name has the same gender under any title and without one.
        return F.concat(F.lit("given-"), F.when(F.initcap(word).isin(*MEN), "m").when(
            F.initcap(word).isin(*WOMEN), "f").otherwise(gender))
    return F.transform(names, lambda w, i: F.struct(
        F.when(w.rlike(f"^{_INITIAL}$"), "initial").when(i == F.size(names) - 1, "surname").otherwise(given(w)).alias("kind"),
        w.alias("value")))


def _units(found: Column, known: Column) -> Column:
    """What a found match is made of: ``kind`` and ``value`` of each part that has a surrogate of its own.

    ``known`` holds the text's names; a word has the same kind in all its mentions.
    """
    kind, match = found["kind"], found["match"]
    names = F.transform(_names(match), lambda unit: F.struct(
        F.coalesce(F.get(F.filter(known, lambda k: k["value"] == unit["value"]), 0)["kind"], unit["kind"]).alias("kind"),
        unit["value"].alias("value")))
    return F.when(kind == "person", names).otherwise(F.array(F.struct(kind.alias("kind"), match.alias("value"))))


def _with_matches(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with ``known``, the names in the text, ``pattern``, which finds them everywhere, and ``found``, all matches with their kinds."""
    none = F.array().cast("array<struct<match:string,kind:string>>")
    # A match's kind is told once; all later steps read it.
    all_of = lambda pattern: F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.struct(
        m.alias("match"), _kind(m).alias("kind")))
    first = docs.withColumn("found", F.when(text.rlike(ANY), all_of(F.lit(ANY))).otherwise(none))
    named = first.withColumn("known", F.filter(
        F.flatten(F.transform(F.filter("found", lambda m: m["kind"] == "person"), lambda m: _names(m["match"]))), lambda unit: unit["kind"] != "initial"))
    # In capitals too, longest first; of several kinds the first counts.
    spelt = named.withColumn("known", F.array_sort(F.array_distinct(F.flatten(F.transform("known", lambda unit: F.array(*[
        F.struct(unit["kind"].alias("kind"), value.alias("value"))
        for value in (unit["value"], F.upper(unit["value"]), F.initcap(unit["value"]))]))))))
    words = F.transform(F.array_sort(F.transform("known", lambda unit: F.struct(
        (-F.length(unit["value"])).alias("n"), unit["value"].alias("value")))), lambda x: x["value"])
    return spelt.withColumn("pattern", F.when(F.size("known") > 0, F.concat(
        F.lit(rf"{ANY}|(?<!\p{{L}})(?:"), F.array_join(F.array_distinct(words), "|"), F.lit(r")(?!\p{L})"))).otherwise(ANY)
    ).withColumn("found", F.when(F.size("known") > 0, all_of(F.col("pattern"))).otherwise(F.col("found")))


def _redrawn(units: DataFrame, secret: DataFrame) -> DataFrame:
    """``kind, value, attempt`` of the units that need another draw for their surrogates to stay distinct.

    ``units`` holds distinct values. Of those that meet the first by value keeps its
    surrogate; one that equals a real value of the corpus is drawn again too.
    """
    real = units.select("kind", F.lower("value").alias("made")).distinct()
    key = F.col("secret")
    settled = stored(units.select("kind", F.lower("value").alias("value")).distinct().join(F.broadcast(secret)).select(
        "kind", "value", F.lit(0).alias("attempt"),
        F.lower(surrogate(key, F.col("kind"), F.col("value"), F.lit(0))).alias("made")), "surrogates")
    while True:
        firsts = settled.groupBy("kind", "made").agg(F.min(F.struct("attempt", "value")).alias("first"), F.count("*").alias("n"))
        taken = firsts.where("n > 1").select("kind", "made", "first").unionByName(
            firsts.join(real, ["kind", "made"], "left_semi").select(
                "kind", "made", F.lit(None).cast("struct<attempt:int,value:string>").alias("first")))
        meets = stored(settled.join(taken, ["kind", "made"]).where("first is null or first.value != value")
                       .select("kind", "value", "attempt").distinct(), "meeting-surrogates")
        if meets.isEmpty():
            return settled.where("attempt > 0").select("kind", "value", "attempt")
        again = meets.withColumn("attempt", F.col("attempt") + 1)
        settled = stored(settled.join(meets, ["kind", "value"], "left_anti").unionByName(again.join(F.broadcast(secret)).withColumn(
            "made", F.lower(surrogate(key, F.col("kind"), F.col("value"), F.col("attempt")))).drop("secret")), "surrogates")


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and ``replaced``, the count by kind.

    Every row is kept; null text stays null with no counts. A column named ``replaced``
    is overwritten. The key travels as a row of a table, so no plan or log shows it.
    """
    text = F.col(text_col)
    secret = docs.sparkSession.createDataFrame([(key,)], "secret string")
    mentions = stored(_with_matches(docs.select(text.alias("text")), F.col("text")).select(
        F.xxhash64("text").alias("text_key"), F.explode(F.array_distinct(F.flatten(F.transform(
            "found", lambda m: _units(m, F.col("known")))))).alias("unit"))
        .select("text_key", "unit.*").where("kind not in ('initial', 'other')").distinct(), "mentions")
    redrawn = _redrawn(mentions.select("kind", "value").distinct(), secret)
    # Few texts hold such values, and the planner knows the written table's size.
    changes = stored(
        mentions.withColumn("low", F.lower("value")).join(redrawn.withColumnRenamed("value", "low"), ["kind", "low"])
        .groupBy("text_key").agg(F.map_from_entries(F.collect_set(F.struct(
            F.concat_ws(":", "kind", "value"), "attempt"))).alias("attempts")), "redrawn")

    def new(unit: Column) -> Column:
        name = F.concat_ws(":", unit["kind"], unit["value"])
        return surrogate(F.col("secret"), unit["kind"], unit["value"], F.coalesce(
            F.when(F.col("attempts").isNotNull(), F.try_element_at(F.col("attempts"), name)), F.lit(0)))

    def replaced(found: Column) -> Column:
        words = F.array_join(F.transform(_units(found, F.col("known")), new), " ")
        title = F.substring_index(found["match"], " ", 1)
        return F.when(_titled(found["match"]), F.concat_ws(" ", title, words)).otherwise(words)

    names = [c for c in docs.columns if c != "replaced"]
    inner = F.col(f"row.`{text_col}`")
    work = _with_matches(docs.select(F.struct(*names).alias("row"), F.xxhash64(text).alias("text_key")), inner).join(
        changes, "text_key", "left").join(F.broadcast(secret))
    changed = F.when(F.size("found") == 0, inner).otherwise(F.array_join(F.flatten(F.transform(
        F.arrays_zip(F.split(inner, F.col("pattern"), -1).alias("gap"), F.col("found").alias("match")),
        lambda x: F.array(x["gap"], F.when(x["match"].isNotNull(), replaced(x["match"])).otherwise("")))), ""))
    counts = F.struct(*[F.size(F.filter("found", lambda m: m["kind"] == kind)).alias(kind) for kind in PATTERNS])
    return work.select(*[(changed if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in names],
                       F.when(inner.isNotNull(), counts).alias("replaced"))
