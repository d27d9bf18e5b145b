"""Personal data and secrets replaced by surrogates of the same kind and format.

The same value gets the same surrogate everywhere, two values never share one, and nobody without
the key can tell which value a surrogate stands for.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikelens.workspace import materialise

#: Given names by gender and script; a surrogate comes from the list that has the name.
GIVEN_NAMES = {
    "female latin": """
        Abigail Ada Adriana Agnes Agnieszka Aisha Alejandra Alexandra Alice Alicia Alina Alison Amalia Amanda Amelia
        Amina Amy Ana Anastasia Andrea Angela Angelika Anita Anja Anke Ann Anna Anne Annette Antonia Ashley Astrid
        Audrey Aurora Ayesha Barbara Beata Beatrice Beatriz Bella Bernadette Beth Betty Beverly Bianca Birgit Bonnie
        Brenda Bridget Brigitte Brittany Camila Camille Carla Carmen Carol Carolina Caroline Carolyn Catherine
        Cecilia Chantal Charlotte Chiara Chloe Christina Christine Cindy Claire Clara Claudia Concepción Cristina
        Cynthia Céline Daniela Danielle Deborah Debra Denise Diana Diane Dolores Donna Dora Doris Dorothy Edith
        Eileen Elaine Eleanor Elena Elisa Elisabeth Eliza Elizabeth Ella Ellen Elsa Emilia Emily Emma Erica Erika
        Esther Eva Eve Evelyn Fatima Fiona Florence Frances Francesca Françoise Frida Gabriela Gabriele Gabriella
        Gail Gemma Geraldine Gertrud Gina Giovanna Gisela Giulia Gloria Grace Greta Guadalupe Hanna Hannah Harriet
        Heather Heidi Heike Helen Helena Helga Hilary Hélène Ida Ilse Imogen Ingrid Inés Irene Irina Iris Isabel
        Isabella Isabelle Jacqueline Jane Janet Janice Jasmine Jean Jeanne Jenna Jennifer Jenny Jessica Jill Joan
        Joanna Josefina Josephine Joyce Juana Judith Judy Julia Juliana Julie Juliette Karen Karin Kate Katharina
        Katherine Kathleen Kathryn Katie Katrin Kavita Kelly Kerstin Kim Kimberly Kirsten Krystyna Lakshmi Lara
        Laura Lauren Layla Leah Lena Leonie Leticia Lily Linda Lisa Lorena Lorraine Louise Lucia Lucy Lucía Luisa
        Lydia Madeleine Madison Magdalena Manuela Margaret Margarita Maria Mariana Marie Marina Marion Marlene Marta
        Martha Martina Mary María Matilda Maureen Małgorzata Megan Melanie Melissa Mercedes Mia Michelle Monica
        Monika Monique Mónica Nadia Nancy Naomi Natalia Natalie Nathalie Nicole Nina Nora Olga Olivia Pamela Paola
        Patricia Paula Pauline Penelope Petra Phoebe Pilar Priya Rachel Raquel Rebecca Regina Renate Renee Rita
        Roberta Rosa Rosalind Rosemary Rosie Ruth Sabine Sabrina Sally Samantha Sandra Sara Sarah Sharon Sheila
        Shirley Silvia Simone Sofia Sofía Sonia Sophia Sophie Stefanie Stella Stephanie Susan Susana Susanne Suzanne
        Svetlana Sylvia Tamara Tanja Tanya Tatiana Teresa Theresa Tina Tracy Ursula Ute Valentina Valeria Valerie
        Vanessa Vera Veronica Victoria Violet Virginie Vivian Wendy Xiomara Yasmin Yolanda Yuki Yvonne Zainab Zoe
        Zofia
    """,
    "male latin": """
        Aaron Abdul Abdullah Abraham Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alex Alexander
        Alexandre Alfred Alfredo Ali Allen Amir Anders Andreas Andrei Andrew Andrzej Andrés Angelo Anthony Antoine
        Anton Antonio Arjun Armando Arnold Arthur Arturo Barry Bastian Ben Benjamin Bernard Bernd Bill Björn Bob
        Boris Brandon Brian Bruce Bruno Bryan Calvin Carl Carlo Carlos Chad Charles Christian Christoph Christophe
        Christopher Claude Colin Connor Craig Cristian Curtis Cédric César Dale Damian Dan Daniel Darren Dave David
        Dennis Derek Diego Dieter Dietrich Dirk Dmitri Dominic Dominik Donald Douglas Duncan Dylan Edgar Eduardo
        Edward Edwin Elias Elijah Emanuel Emil Emilio Emmanuel Enrique Enzo Eric Erich Erik Ernest Ernst Esteban
        Ethan Eugene Evan Fabian Felipe Felix Ferdinand Fernando Filippo Florian Francesco Francis Francisco Frank
        Franz François Fred Frederick Friedrich Fritz Gareth Gary Geoffrey Georg George Georges Gerald Gerard
        Gerhard Giorgio Giovanni Giuseppe Glenn Gordon Graham Greg Gregory Guido Guillaume Guillermo Gustav Gustavo
        Günter Hans Harold Harry Hassan Hector Heinrich Heinz Helmut Henri Henrik Henry Herbert Hermann Hiroshi
        Horst Howard Hugh Hugo Hussein Ian Ibrahim Ignacio Igor Isaac Ismail Ivan Jack Jacob Jacques Jaime Jakob
        James Jan Jason Javier Jeff Jeffrey Jens Jeremy Jerome Jerry Jesse Jesús Jim Jimmy Joachim Joaquín Joe Joel
        Johann Johannes John Johnny Jon Jonas Jonathan Jorge Jose Josef Joseph Joshua José João Juan Julian Julien
        Julio Justin Jürgen Kai Karl Keith Ken Kenji Kenneth Kevin Klaus Konrad Krzysztof Kurt Kyle Lars Laurent
        Lawrence Lee Leo Leon Leonard Leonardo Lewis Liam Logan Lorenzo Louis Luc Luca Lucas Luigi Luis Lukas Luke
        Magnus Malcolm Manfred Manuel Marc Marcel Marco Marcos Marcus Mario Mark Markus Martin Mateo Matteo Matthew
        Matthias Maurice Mauricio Max Maximilian Michael Miguel Mike Mikhail Mohamed Mohammed Muhammad Mustafa
        Nathan Nathaniel Neil Nicholas Nick Nicola Nicolas Niels Nigel Noah Norman Olaf Oliver Olivier Omar Oscar
        Otto Owen Pablo Paolo Pascal Patrick Paul Pedro Peter Phil Philip Philippe Phillip Pierre Pieter Piotr
        Rafael Rainer Raj Rajesh Ralf Ralph Ramón Raymond Raúl René Ricardo Riccardo Richard Rob Robert Roberto
        Rodrigo Roger Roland Rolf Roman Ronald Ross Roy Rudolf Rupert Russell Ryan Salvador Sam Samuel Sanjay
        Santiago Scott Sean Sebastian Sergei Sergio Seth Simon Stanley Stefan Stefano Stephen Steve Steven Stuart
        Sven Takashi Ted Terry Theo Theodore Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tomasz Tomás Tony
        Travis Trevor Tyler Udo Ulrich Uwe Victor Vijay Vikram Vincent Vincenzo Vladimir Víctor Walter Warren Wayne
        Werner Wilhelm William Winston Wolfgang Xavier Yusuf Yves Zachary Étienne
    """,
    "female cyrillic": """
        Алина Алла Анастасия Анна Антонина Валентина Валерия Вера Вероника Виктория Галина Дарья Евгения Екатерина
        Елена Елизавета Жанна Зинаида Зоя Инна Ирина Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина
        Мария Надежда Наталья Нина Оксана Ольга Полина Раиса Римма Светлана София Софья Тамара Татьяна Ульяна Юлия
        Яна
    """,
    "male cyrillic": """
        Александр Алексей Анатолий Андрей Антон Аркадий Артур Артём Богдан Борис Вадим Валентин Валерий Василий
        Виктор Виталий Владимир Владислав Вячеслав Геннадий Георгий Глеб Григорий Даниил Денис Дмитрий Евгений Егор
        Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён
        Сергей Сергий Станислав Степан Тимофей Тимур Фёдор Эдуард Юрий Ярослав
    """,
}

#: Forms of address; the capitalised word behind them and any given names is a surname.
TITLES = (
    r"(?:Mr|Mrs|Ms|Mx|Dr|Prof|Rev|Hon|Capt|Sgt|Lt|Col|Gen|Sen|Gov|Sr|Sra|Srta|Mme|Mlle|Dott|Ing)\.?"
    r"|Miss|Sir|Lady|Lord|Dame|Doctor|Professor|Herrn?|Frau|Fräulein|Doktor|Monsieur|Madame|Mademoiselle"
    r"|Señor|Señora|Señorita|Don|Doña|Signora?|Signorina|Senhora?|[Гг]осподин|[Гг]оспожа|[Гг]-н|[Гг]-жа"
)


def _any_of(words: list[str]) -> str:
    """A pattern for any of the words, the longest first, that reads each letter once."""
    tails: dict[str, list[str]] = {}
    for word in filter(None, words):
        tails.setdefault(word[0], []).append(word[1:])
    if not tails:
        return ""
    return "(?:" + "|".join(c + _any_of(t) for c, t in sorted(tails.items())) + ")" + "?" * ("" in words)


_NAMES = _any_of([n for names in GIVEN_NAMES.values() for n in names.split()])

#: Words before a value that stay: what a secret is called, forms of address, initials and particles.
#: Given names before a surname are replaced by others.
SECRET_LABEL = r"(?i:password|passwd|token|secret|api_key)\s?[=:]\s?[\"']?"
PERSON_HEAD = (
    rf"(?:(?:{TITLES}|{_NAMES}(?:-{_NAMES})?) )+(?:\p{{Lu}}\. ?)*"
    r"(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|ten|ter|zu|al|el|bin) )*"
)
#: What is often named after people, or stands behind words that are given names too: never a surname.
NOT_SURNAMES = (
    "Academy Airport Avenue Award Boulevard Cathedral Church City College County Era Faith Foundation Hospital Hotel"
    " Institute Island Islands Library Museum Period Power Prize River Road School Square Station Street Theatre University"
)
SURNAME = (
    rf"(?!(?:{'|'.join(NOT_SURNAMES.split())})(?!\p{{L}}))"
    r"\p{Lu}(?:\p{L}|['’]\p{Lu})\p{L}*(?:-\p{L}+|['’]\p{Lu}\p{L}*)*"
)

#: What is replaced, in order of precedence: each kind and its pattern.
KINDS = {
    "secret": rf"(?<![\w-])(?=[aApPsStT]){SECRET_LABEL}[A-Za-z0-9_\-+/]{{8,}}",
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "access key": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
    "hex secret": r"(?<!\w)(?=[A-Fa-f]*+[0-9])(?=[0-9]*+[A-Fa-f])[0-9A-Fa-f]{16,}(?!\w)",
    "account": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?!\w)",
    "address": r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.[0-9])",
    "card": r"(?<![\w-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-])",
    "phone": r"(?<!\w)(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)"
    r"|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){3,5}(?!\w)",
    "id number": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "surname": rf"(?=\p{{Lu}})(?<!\p{{L}}){PERSON_HEAD}{SURNAME}",
}
#: Values begin where no word goes on; checking that first skips most places of a text.
PATTERN = r"(?<!\w)(?=[\w\p{L}+(.%-])(?:" + "|".join(KINDS.values()) + ")"

#: Syllables that surnames are made of.
_SYLLABLES = {
    "latin": "ba do fen gar hol ker lin mar nor pel ros sten tal ver win zan".split(),
    "cyrillic": "бар вет гор дол жан зим кор лев мир нов пол рад сад тол ухт чер".split(),
}


def _kind(value: Column) -> Column:
    """Which kind a found value is."""
    known = F.when(value.rlike(f"^{SECRET_LABEL}"), "secret")
    for kind in ("email", "access key", "hex secret", "address", "card", "id number", "account", "phone"):
        known = known.when(value.rlike(f"^(?:{KINDS[kind]})$"), kind)
    return known.when(value.rlike(r"\p{IsCyrillic}\P{L}*$"), "surname cyrillic").otherwise("surname latin")


def _head(value: Column) -> Column:
    """What stands before the part that identifies: a secret's label, a title or a given name."""
    return F.regexp_extract(value, f"^(?:{SECRET_LABEL}|{PERSON_HEAD})", 0)


def other_names(key: str) -> dict[str, str]:
    """For each given name another one of the same list: the next in an order drawn by the key.

    So no two names share one, and none stays as it is.
    """
    others = {}
    for listed in map(str.split, GIVEN_NAMES.values()):
        drawn = sorted(listed, key=lambda name: hashlib.sha256(f"{key}\0{name}".encode()).digest())
        others.update(zip(drawn, drawn[1:] + drawn[:1]))
    return others


def _people(found: Column) -> tuple[Column, Column]:
    """Surnames and given names of the people among the found values."""
    people = F.filter(found, lambda value: value.rlike(f"^{KINDS['surname']}$"))
    given = lambda value: F.regexp_extract_all(_head(value), F.lit(rf"(?<!\p{{L}}){_NAMES}(?!\p{{L}})"), F.lit(0))
    return F.transform(people, lambda value: F.regexp_replace(value, f"^{PERSON_HEAD}", "")), F.flatten(F.transform(people, given))


def _renamed(head: Column, key: str) -> Column:
    """The head with every given name in it replaced by another."""
    others = F.str_to_map(F.lit(",".join(map(":".join, other_names(key).items()))), F.lit(","), F.lit(":"))
    words = F.split(head, r"(?<=\P{L})|(?=\P{L})")
    return F.array_join(F.transform(words, lambda word: F.coalesce(F.try_element_at(others, word), word)), "")


def _luhn(digits: Column) -> Column:
    """Sum of the digits from the right, every second one doubled and its digits added."""
    doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    each = F.transform(
        F.reverse(F.split(digits, "")), lambda d, i: F.when(i % 2 == 1, doubled(d.cast("int"))).otherwise(d.cast("int"))
    )
    return F.aggregate(each, F.lit(0), lambda a, b: a + b)


def _surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """A value of the same kind and format, drawn by the key."""
    seed = F.concat(F.lit(f"{key}\0{attempt}\0"), kind, F.lit("\0"), value)
    stream = F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("+")), 256))
    drawn = lambda i: F.conv(F.substring(stream, i % 64 * 2 + 1, 2), 16, 10).cast("int")

    def same_form(text: Column, letters: Column | int = 26) -> Column:
        return F.array_join(
            F.transform(
                F.split(text, ""),
                lambda c, i: F.when(c.between("0", "9"), (drawn(i) % 10).cast("string"))
                .when(c.between("a", "z"), F.char(97 + drawn(i) % letters))
                .when(c.between("A", "Z"), F.char(65 + drawn(i) % letters))
                .otherwise(c),
            ),
            "",
        )

    def keeping(pattern: str, text: Column) -> Column:
        kept = F.regexp_extract(text, pattern, 0)
        return F.concat(kept, same_form(F.substr(text, F.length(kept) + 1)))

    top = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    numbers = same_form(value)
    plain = F.regexp_replace(numbers, "[^0-9]", "")
    # The last digit is set so that a valid card number gives a valid one.
    fix = (plain.substr(F.length(plain), F.lit(1)).cast("int") + _luhn(F.regexp_replace(value, "[^0-9]", "")) - _luhn(plain) + 200) % 10
    octets = F.array_join(F.transform(F.split(value, r"\."), lambda _, i: (1 + drawn(i) % 254).cast("string")), ".")
    chosen = F.when(kind == "email", F.concat(same_form(F.substr(value, F.lit(1), F.length(value) - F.length(top))), top))
    chosen = (
        chosen.when(kind == "access key", keeping("^AKIA", value))
        .when(kind == "hex secret", same_form(value, 6))
        .when(kind == "address", octets)
        .when(kind == "card", F.concat(F.substr(numbers, F.lit(1), F.length(numbers) - 1), fix.cast("string")))
        .when(kind == "account", keeping("^[A-Z]{2}", value))
        .when(kind == "phone", keeping(r"^(?:\+[0-9]{1,3}(?=[ .-]))?", value))
    )
    for script, syllables in _SYLLABLES.items():
        parts = [F.get(F.array(*map(F.lit, syllables)), drawn(F.lit(i)) % len(syllables)) for i in range(4 + attempt)]
        chosen = chosen.when(kind == f"surname {script}", F.initcap(F.concat(*parts)))
    hexadecimal = value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")
    return chosen.when(hexadecimal, same_form(value, 6)).otherwise(same_form(value))


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """``kind, value, surrogate`` for distinct ``kind, value``.

    No two values of the table share a surrogate, and no surrogate is itself one of the values:
    where a draw collides, that value draws again.
    """
    waiting = materialise(values)
    taken = waiting.select(F.col("value").alias("surrogate")).distinct()
    settled, attempt = None, 0
    while True:
        drawn = waiting.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), key, attempt))
        first = F.row_number().over(Window.partitionBy("surrogate").orderBy("kind", "value")) == 1
        tried = materialise(
            drawn.withColumn("first", first)
            .join(taken.withColumn("clash", F.lit(True)), "surrogate", "left")
            .select("kind", "value", "surrogate", (F.col("first") & F.col("clash").isNull()).alias("free"))
        )
        done = tried.where("free").drop("free")
        settled = done if settled is None else settled.union(done)
        waiting = tried.where("NOT free").select("kind", "value")
        if waiting.isEmpty():
            return settled
        taken = taken.union(done.select("surrogate"))
        attempt += 1


def replace_personal_data(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """The same rows and columns, with every value that ``KINDS`` describes replaced in the text.

    Names of people found in a text are also replaced where they stand alone in it.

    Texts without such values, empty texts and nulls stay as they are, and so does everything
    around a value. Repeated rows are all treated alike. An empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    # Every value but a person's name has one of these characters, which are quicker to look for.
    likely = F.col("text").rlike("[0-9@=:]") | F.col("text").rlike(KINDS["surname"])
    found = F.when(likely, F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)))
    surnames, given = _people(F.col("found"))
    # Backwards, a longer name comes before one that it begins with.
    names = F.array_join(F.reverse(F.array_sort(F.array_union("surnames", "given"))), "|")
    alone = F.concat(F.lit(PATTERN + r"|(?<!\p{L})(?:"), names, F.lit(r")(?!\p{L})"))
    hits = materialise(
        rows.withColumn("found", found).where(F.size("found") > 0)
        .withColumns({"surnames": surnames, "given": given})
        .withColumn("pattern", F.when(F.size("surnames") > 0, alone).otherwise(PATTERN))
        .withColumn("found", F.when(F.size("surnames") > 0, F.regexp_extract_all("text", "pattern", F.lit(0))).otherwise(F.col("found")))
        .drop("given").withColumn("hit", F.monotonically_increasing_id())
    )
    places = hits.select("hit", "surnames", F.posexplode("found").alias("place", "match")).select(
        "hit", "place", _kind(F.col("match")).alias("kind"), "match",
        F.when(F.array_contains("surnames", F.col("match")), "").when(F.col("match").rlike(f"^{_NAMES}$"), F.col("match"))
        .otherwise(_head(F.col("match"))).alias("head"),
    ).withColumn("value", F.substr("match", F.length("head") + 1))
    drawn = surrogates(places.where("value != ''").select("kind", "value").distinct(), key)
    whole = F.concat(_renamed(F.col("head"), key), F.coalesce("surrogate", F.lit(""))).alias("surrogate")
    news = (
        places.join(drawn, ["kind", "value"], "left")
        .groupBy("hit")
        .agg(F.array_sort(F.collect_list(F.struct("place", whole))).alias("news"))
    )
    between = F.split("text", F.col("pattern"), -1)
    text = F.array_join(
        F.flatten(F.transform(between, lambda part, i: F.array(part, F.coalesce(F.get("news", i)["surrogate"], F.lit(""))))), ""
    )
    replaced = hits.join(news, "hit").select("row", text.alias("text"))
    clean = rows.where(~F.coalesce(likely & F.col("text").rlike(PATTERN), F.lit(False))).select("row", "text")
    result = clean.union(replaced)
    return result.select(
        *(F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns)
    )
