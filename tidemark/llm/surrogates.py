"""Replace personal data and secrets by keyed surrogates of the same kind and shape.

Every e-mail address, phone, card, account or social security number, IP address, secret and name
gets one surrogate for the whole table, so mentions of one person or thing still belong together. Letters stay
letters of their script and case, vowels stay vowels, digits stay digits, and listed given names become
others of the same gender. No two entities share a surrogate and none gets another's real value: clashes are
searched over all entities, and the losers draw again. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GIVEN_NAMES = {
    "female": "Alice Anna Carla Clara Diana Elena Emma Eva Flora Greta Helen Ida Irene Julia Laura Lena Lucia Maria Nina Olivia Paula Rosa Sofia Vera".split(),
    "male": "Adam Albert Anton Bruno Carlos David Erik Felix George Hugo Ivan Jakob John Karl Leo Louis Martin Oscar Paul Peter Robert Simon Thomas Victor".split(),
    "female, Cyrillic": "Алла Анна Вера Дарья Елена Зоя Ирина Мария Нина Ольга Софья Юлия".split(),
    "male, Cyrillic": "Андрей Борис Виктор Глеб Иван Игорь Максим Олег Павел Пётр Роман Юрий".split(),
}
# Titles that announce a name, in English, German, French, Spanish and Russian.
TITLES = "Mrs?|Ms|Miss|Dra?|Doctor|Profa?|Professor|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Sra?|Г-н|Г-жа|Господин|Госпожа"
GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
# Words after a title that isn't followed by another one, and listed given names with the capitalised word after them.
NAME = (rf"(?=\p{{Lu}})(?!(?:{TITLES})(?!\p{{L}}))(?:\p{{Lu}}(?:(?<=(?<!\p{{L}})(?:{TITLES})\.? .)|(?<=(?<!\p{{L}})(?:{TITLES})\.? \p{{Lu}}\p{{Ll}}{{1,24}} .)"
        rf"|(?<=(?<!\p{{L}})(?:{GIVEN}) .))\p{{Ll}}+|(?<!\p{{L}})(?:{GIVEN})(?= \p{{Lu}}\p{{Ll}}))")
SECRET_KEY = r"(?i:token|secret|password|passwd|api_key|apikey)[\"']?\s?"
HEX = "[0-9A-Fa-f]{1,4}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    # without quotes, calls in program code are no secrets, nor are words without digits after a colon
    "secret": rf"(?<=[\"'])(?<={SECRET_KEY}[=:]\s?[\"'])[^\"'\s]{{8,}}+(?=[\"'])"
              rf"|(?<=[=:\s])(?:(?<={SECRET_KEY}=\s?)|(?<={SECRET_KEY}:\s?)(?=\S*\d))(?![\w.]+\()[^\"'\s<>&]{{7,}}[^\"'\s<>&.,;:!?)\]}}]",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "address": rf"(?<![\p{{N}}.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\p{{N}})",
    "address_v6": rf"(?<![:\p{{L}}\p{{N}}])(?=[A-Fa-f:]*\d)(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}})(?![:\p{{L}}\p{{N}}]|\.\d)",
    "phone": r"(?<![\p{N}+])(?:\+?\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\p{N}+])\+\d{1,3}(?:[ .-]\d{2,5}){2,5}(?!\d)|(?<![\p{N}-])\d{3}-\d{3}-\d{4}(?![\d-])"
             r"|(?<![\p{N}+])\+[1-9]\d{7,14}(?!\d)|(?<![\p{N}.,-])(?:1[ .-])?\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}(?![\d-]|[.,]\d)"
             r"|(?<![\p{N}.,:-])0[1-9]\d{0,3}(?:[ /-]\d{5,8}|[ -]\d{3,4}[ -]\d{3,4}|(?:[ .-]\d{2}){4})(?![\d-]|[.,]\d)",
    "number": r"(?<!\p{N})\d{4}[ -]\d{6}[ -]\d{5}(?!\p{N})|(?<!\p{N})\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\p{N})|(?<![\p{N}-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": NAME,
}
ANY = "|".join(PATTERNS.values())
# Texts without any of this hold nothing to replace; most texts are settled by this cheap test.
HINT = rf"[@=\d]|:\s?[\"']|(?=\p{{Lu}})(?:(?:{TITLES})\.?|{GIVEN}) \p{{Lu}}"
# A letter or digit is replaced by another of its row.
ALPHABETS = ["0123456789", "aeiouy", "bcdfghjklmnpqrstvwxz", "AEIOUY", "BCDFGHJKLMNPQRSTVWXZ", "àáâäèéêëìíîïòóôöùúûü", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ",
             "аеиоуыэюя", "бвгджзклмнпрстфхцчш", "АЕИОУЫЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ"]
# Kinds whose upper and lower case spellings mean the same.
CASELESS = ("email", "address_v6")
# Draws after which a surrogate may grow by a character, so that short names never run out.
PATIENCE = 3


def kind_of(entity: Column) -> Column:
    """The kind of a match of ``ANY``; what only its surroundings reveal is a name or a secret."""
    kind = F.when(entity.rlike(r"^\p{Lu}\p{Ll}+$"), "name").otherwise("secret")
    for name in ("number", "phone", "address", "address_v6", "account", "email"):
        kind = F.when(entity.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def surrogate(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """The surrogate drawn for an entity at its ``attempt``, the same for the same key."""
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, entity, attempt.cast("string")), 256)

    def reshape(text: Column, alphabets: list[str] = ALPHABETS) -> Column:
        def other(char: Column, k: Column) -> Column:
            new = char
            for alphabet in alphabets:
                drawn = F.substring(F.lit(alphabet), F.pmod(F.xxhash64(seed, k), F.lit(len(alphabet))).cast("int") + 1, F.lit(1))
                new = F.when((char != "") & (F.instr(F.lit(alphabet), char) > 0), drawn).otherwise(new)
            return new

        return F.array_join(F.transform(F.split(text, ""), other), "")

    more = F.when(attempt >= PATIENCE, F.substring(F.regexp_replace(seed, "[^a-f]", ""), F.lit(1), (attempt / PATIENCE).cast("int"))).otherwise("")
    split = F.length(F.regexp_extract(entity, r"^(?:\+\d{1,3}(?=[ (.-])|[A-Z]{2}(?=\d))", 0))  # country codes stay
    numbers = F.concat(F.substring(entity, F.lit(1), split), reshape(F.substring(entity, split + 1, F.length(entity))))
    octets = F.array_join(F.transform(F.array(*map(F.lit, range(4))), lambda k: (F.pmod(F.xxhash64(seed, k), F.lit(254)) + 1).cast("string")), ".")
    mail = F.concat(reshape(F.substring_index(entity, "@", 1)), more, F.lit("@"), reshape(F.regexp_extract(entity, r"@([^.]+)", 1)), F.lit(".example.com"))
    name = F.concat(reshape(F.substring(entity, F.lit(1), F.length(entity) - 1)), more, F.substring(entity, F.length(entity), F.lit(1)))
    for names in GIVEN_NAMES.values():
        # all names of a list move on by the same keyed number of places, so they stay distinct
        step = F.pmod(F.xxhash64(F.lit(key)), F.lit(len(names) - 1)) + 1
        place = F.array_position(F.array(*map(F.lit, names)), entity)
        name = F.when(place > 0, F.element_at(F.array(*map(F.lit, names)), (F.pmod(place - 1 + step, F.lit(len(names))) + 1).cast("int"))).otherwise(name)
    secret = (F.when(entity.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), reshape(entity, ["0123456789", "abcdef", "ABCDEF"]))
              .otherwise(reshape(entity)))
    groups = reshape(entity, ["0123456789", "abcdef"])
    return (F.when(kind == "email", mail).when(kind == "address", octets).when(kind == "address_v6", groups).when(kind == "name", name)
            .when(kind == "secret", secret).otherwise(numbers))


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``entity`` and a ``surrogate`` of its own for each distinct entity.

    A surrogate that another entity drew, or that is a real entity, is drawn again. Given names are only
    exchanged among themselves, so theirs may be names that occur.
    """
    listed = F.col("entity").isin(*(n for names in GIVEN_NAMES.values() for n in names))
    real = entities.select(F.col("entity").alias("surrogate"), F.lit(True).alias("is_real"))
    drawn = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = drawn.withColumn("surrogate", surrogate(F.col("kind"), F.col("entity"), F.col("attempt"), key))
        # who drew a surrogate first keeps it
        winner = drawn.groupBy("surrogate").agg(F.min(F.struct(~listed, "attempt", "kind", "entity")).alias("winner"))
        drawn = (drawn.join(winner, "surrogate").join(real.dropDuplicates(["surrogate"]), "surrogate", "left")
                 .withColumn("again", (F.col("winner.entity") != F.col("entity")) | (F.col("winner.kind") != F.col("kind"))
                             | (F.col("is_real").isNotNull() & ~listed))
                 .select("kind", "entity", "surrogate", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"), "again").checkpoint())
        if drawn.where("again").isEmpty():
            return drawn.select("kind", "entity", "surrogate")
        drawn = drawn.drop("surrogate", "again")


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col``, and ``n_replaced``, the number of entities replaced.

    All other columns stay, and a text without entities stays as it is, null and empty ones too. A name
    is also replaced where its words occur alone in the same text. Upper and lower case
    spellings of an address are one entity, those of a secret are not. An existing column ``n_replaced`` is replaced.
    """
    keep = [c for c in docs.columns if c != "n_replaced"]
    text = F.col(text_col)
    hit = F.coalesce(text.rlike(HINT) & text.rlike(ANY), F.lit(False))
    names = F.array_distinct(F.regexp_extract_all("_text", F.lit(NAME), F.lit(0)))
    touched = docs.where(hit).select(F.struct(*keep).alias("_doc"), text.alias("_text"))
    touched = touched.withColumn("_names", names).withColumn("_pattern", F.when(F.size("_names") > 0, F.concat(
        F.lit(ANY + r"|(?<!\p{L})(?:"), F.array_join("_names", "|"), F.lit(r")(?!\p{L})"))).otherwise(F.lit(ANY)))
    touched = touched.withColumn("_key", F.sha2("_text", 256))

    # copies of a text are searched once
    found = touched.select("_key", F.regexp_extract_all("_text", F.col("_pattern"), F.lit(0)).alias("found"))
    spots = (found.groupBy("_key").agg(F.first("found").alias("found")).select("_key", F.posexplode("found").alias("at", "seen"))
             .withColumn("loud", (F.upper("seen") == F.col("seen")) & (F.lower("seen") != F.col("seen"))).withColumn("kind", kind_of(F.col("seen")))
             .withColumn("entity", F.when(F.col("kind").isin(*CASELESS), F.lower("seen")).otherwise(F.col("seen"))).checkpoint())
    drawn = draw_surrogates(spots.select("kind", "entity").distinct(), key)
    given = F.when(F.col("loud") & F.col("kind").isin(*CASELESS), F.upper("surrogate")).otherwise(F.col("surrogate"))
    new = (spots.join(drawn, ["kind", "entity"]).groupBy("_key")
           .agg(F.sort_array(F.collect_list(F.struct("at", given.alias("new")))).alias("_new")))
    between = F.split("_text", F.col("_pattern"), -1)
    rebuilt = F.array_join(F.zip_with(between, "_new.new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = touched.join(new, "_key").select(
        *(rebuilt.alias(c) if c == text_col else F.col(f"_doc.{c}").alias(c) for c in keep), F.size("_new").alias("n_replaced"))
    return docs.where(~hit).select(*keep, F.lit(0).alias("n_replaced")).unionByName(changed)
