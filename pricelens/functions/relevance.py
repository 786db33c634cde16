"""Relevance rules for scraped products, as Spark column expressions.

Two rule sets exist and differ on purpose: the scraper-side set (used while
scraping and when exporting cells) and the warehouse-side set (used to clean
the raw table).  Patterns are kept as data below; each set becomes one
boolean expression evaluated inside the JVM.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import ACCENTED, PLAIN

# Excluded on every shop: mouthguard cases.
ALWAYS_EXCLUDED = [r"\bmouthguards?\s+cases?\b"]

# Excluded on sport-direct: laptop sleeves and women's wear.
SPORT_DIRECT_EXCLUDED = [r"\blaptop[\s_-]+sleeves?\b", r"women"]

# Excluded on jumia: off-topic items that its sport categories return
# (VR headsets, toothpaste, bags, stationery, clothing, shoe care, garden
# tools, lice combs ...), matched on accent-folded lower-case text.
JUMIA_EXCLUDED_TERMS = [
    r"vr[\s_-]*box", r"vrbox", r"virtual[\s_-]*reality", r"realite[\s_-]*virtuelle",
    r"casque[\s_-]+vr", r"lunettes?[\s_-]+vr", r"3d[\s_-]+vr",
    r"dentifrice", r"mousse[\s_-]+blanchissante?", r"eelhoe", r"menthe[\s_-]+poivree",
    r"dents?[\s_-]+sensibles?", r"haleine", r"sacs?", r"machines?", r"revelateurs?", r"cahiers?",
    r"stickers?", r"leds?", r"notebooks?", r"jeux?", r"espadrilles?", r"t[\s-]*shirts?", r"tee[\s-]*shirts?",
    r"mugs?", r"sandales?", r"piege[\s_-]+aquatique", r"braces?", r"bracelets?", r"poissons?", r"montres?",
    r"casquettes?",
    r"medical(?:e|es|s|aux)?", r"dentaire", r"dental", r"brosses?", r"let", r"top[\s_-]*coat", r"vernis",
    r"cirage", r"nettoyant[\s_-]+chaussures?", r"nettoyant[\s_-]+auto", r"car[\s_-]+interior",
    r"vinyle?", r"vinyl", r"caoutchouc", r"renovation[\s_-]+treatment", r"application[\s_-]+sponge",
    r"shine\s*(?:&|and)?\s*protect", r"flamingo", r"kiwi", r"opi", r"bellota", r"scies?", r"jardinage",
    r"elagage", r"dents?[\s_-]+japonaises?", r"lame[\s_-]+incurvee", r"protege[\s_-]*main",
    r"peignes?", r"anti[\s_-]*poux", r"poux", r"lentes?", r"cuir[\s_-]+chevelu", r"pelage[\s_-]+animal",
]

# Dental / sleep products sold as mouth guards.
DENTAL_TERMS = [
    r"anti[\s-]*snor(?:e|ing)", r"snor(?:e|ing)", r"sleep(?:\s+apnea|\s+aid|right)?", r"apnea", r"cpap",
    r"bruxism", r"grind(?:ing)?", r"clench(?:ing)?", r"tmj",
    r"night(?:time)?\s*(?:guard|mouth\s*guard|mouthguard)?", r"dental", r"dentek", r"oral[\s-]*b",
    r"splint", r"whiten(?:ing)?", r"retainer",
]

# Words naming a mouth guard.
MOUTHGUARD_TERMS = [r"mouth\s*guards?", r"mouthguards?", r"mouth\s*pieces?", r"mouthpieces?",
                    r"gum\s*shields?", r"gumshields?"]

# Words that put a mouth guard in a combat-sports context.
COMBAT_CONTEXT_TERMS = [
    r"boxing", r"mma", r"martial\s+arts?", r"kickboxing", r"muay\s+thai", r"ufc", r"combat",
    r"fight(?:ing)?", r"sparring", r"gum\s*shields?", r"gumshields?", r"rdx", r"meister", r"venum",
    r"everlast", r"fairtex", r"hayabusa", r"sanabul", r"title\s+boxing",
]

COMBAT_CATEGORIES = ["combat-sports", "combat_boxing_mma"]

# Name patterns a sport-direct result must all match for its search query.
REQUIRED_NAME_PATTERNS = {
    "basketball": [r"\bbasketball\b"],
    "basketball shoes": [r"\bbasketball\b", r"\b(shoe|shoes|trainer|trainers)\b"],
    "compression sleeves": [r"\b(compression|sleeve|sleeves)\b"],
    "football": [r"\b(football|ball|balls)\b"],
    "footballs": [r"\b(football|ball|balls)\b"],
    "football boots": [r"\b(football|boot|boots|astro|turf|firm ground|fg|mg|ag)\b"],
    "football shoes": [r"\b(football|boot|boots|astro|turf|firm ground|fg|mg|ag)\b"],
    "goalkeeper gloves": [r"\b(goalkeeper|glove|gloves)\b"],
    "shin pads": [r"\b(shin|guard|guards|pad|pads)\b"],
    "creatine": [r"\bcreatine\b"],
    "supplements": [r"\b(supplement|supplements|vitamin|multivitamin|omega|probiotic|protein|creatine|cbd|caps|capsule|capsules|tablet|tablets|softgel|softgels|oil)\b"],
    "whey protein": [r"\b(whey|protein)\b"],
    "boxing gloves": [r"\b(boxing|glove|gloves)\b"],
    "groin guards": [r"\b(groin|abdo|protector)\b"],
    "head guard": [r"\b(headguard|headguards|head guard|head guards|headgear)\b"],
    "mouthguards": [r"\b(mouthguard|mouthguards|mouth guard|mouth guards|mgrd)\b"],
    "shin guards": [r"\b(shin|guard|guards|pad|pads)\b"],
    "tennis balls": [r"\btennis\b", r"\b(ball|balls)\b"],
    "tennis rackets": [r"\btennis\b", r"\b(racket|rackets|racquet|racquets)\b"],
    "volleyball": [r"\bvolleyball\b"],
}


def word_alternation(terms: list[str]) -> str:
    return r"(?i)\b(?:" + "|".join(terms) + r")\b"


def any_of(patterns: list[str]) -> str:
    return "(?i)(?:" + "|".join(patterns) + ")"


def fold_sql(c: Column) -> Column:
    """Lower case with the 27-letter accent map (warehouse-side folding)."""
    return F.translate(F.lower(c), ACCENTED, PLAIN)


def _accent_table() -> tuple[str, str]:
    """Letters with accents and their plain forms, then the accents themselves, which have none."""
    plain, bare = {}, []
    for c in map(chr, range(0x80, 0x3000)):
        letters = [x for x in unicodedata.normalize("NFKD", c) if not unicodedata.combining(x)]
        if not letters:
            bare.append(c)
        elif len(letters) == 1 and letters[0] != c:
            plain[c] = letters[0]
    return "".join([*plain, *bare]), "".join(plain.values())


EVERY_ACCENTED, EVERY_PLAIN = _accent_table()


def fold_text(c: Column) -> Column:
    """Lower, every accent folded, white-space runs to one space, trimmed; null to ''."""
    folded = F.translate(F.lower(F.coalesce(c, F.lit(""))), EVERY_ACCENTED, EVERY_PLAIN)
    return F.trim(F.regexp_replace(folded, r"(?U)\s+", " "))


def scraper_haystack(name: Column, features: Column, url: Column) -> Column:
    """Searchable text of a record: name, features and URL, each folded."""
    return F.concat_ws(" ", fold_text(name), fold_text(features), fold_text(url))


def scraper_excluded(hay: Column, store_name: Column) -> Column:
    always = hay.rlike(any_of(ALWAYS_EXCLUDED))
    jumia = (store_name == "jumia") & hay.rlike(word_alternation(JUMIA_EXCLUDED_TERMS))
    sport_direct = (store_name == "sport-direct") & hay.rlike(any_of(SPORT_DIRECT_EXCLUDED))
    dental = hay.rlike(word_alternation(DENTAL_TERMS)) & ~hay.rlike(word_alternation(COMBAT_CONTEXT_TERMS))
    return always | F.coalesce(jumia, F.lit(False)) | F.coalesce(sport_direct, F.lit(False)) | dental


def scraper_relevant(hay: Column, store_name: Column, category: Column, mouthguard_query: Column | None = None) -> Column:
    """Scraper-side relevance: not excluded; in combat categories (or for a
    mouthguard search) a mouth guard needs combat context."""
    mg = hay.rlike(word_alternation(MOUTHGUARD_TERMS))
    combat = hay.rlike(word_alternation(COMBAT_CONTEXT_TERMS))
    needs = F.coalesce(category.isin(COMBAT_CATEGORIES), F.lit(False)) & mg
    if mouthguard_query is not None:
        needs = needs | mouthguard_query
    return ~scraper_excluded(hay, store_name) & (~needs | (mg & combat))


def warehouse_irrelevant(name: Column, url: Column, features: Column, category: Column,
                         store: Column, source: Column) -> Column:
    """Warehouse-side rules over raw columns.

    Combat mouth guards are judged on the name only (cases, or no combat
    context); the shop rules look at name, URL, features and category.
    """
    nm = fold_sql(F.coalesce(name, F.lit("")))
    combat_mg = (
        (F.lower(F.coalesce(category, F.lit(""))) == "combat-sports")
        & nm.rlike(word_alternation(MOUTHGUARD_TERMS))
        & (nm.rlike(any_of(ALWAYS_EXCLUDED)) | ~nm.rlike(word_alternation(COMBAT_CONTEXT_TERMS)))
    )
    shop = fold_sql(F.concat(F.coalesce(store, F.lit("")), F.lit(" "), F.coalesce(source, F.lit(""))))
    text = fold_sql(F.concat_ws(" ", F.coalesce(name, F.lit("")), F.coalesce(url, F.lit("")),
                                F.coalesce(features, F.lit("")), F.coalesce(category, F.lit(""))))
    jumia = shop.rlike(r"\bjumia\b") & text.rlike(word_alternation(JUMIA_EXCLUDED_TERMS))
    sport_direct = shop.rlike(r"\bsport-direct\b") & text.rlike(r"(laptop[\s_-]+sleeves?|women)")
    return combat_mg | jumia | sport_direct


def warehouse_rule(name, url, features, category, store, source) -> Column:
    """Which warehouse rule flags the row (first of combat_mouthguard, jumia, sport_direct)."""
    nm = fold_sql(F.coalesce(name, F.lit("")))
    combat_mg = (
        (F.lower(F.coalesce(category, F.lit(""))) == "combat-sports")
        & nm.rlike(word_alternation(MOUTHGUARD_TERMS))
        & (nm.rlike(any_of(ALWAYS_EXCLUDED)) | ~nm.rlike(word_alternation(COMBAT_CONTEXT_TERMS)))
    )
    shop = fold_sql(F.concat(F.coalesce(store, F.lit("")), F.lit(" "), F.coalesce(source, F.lit(""))))
    text = fold_sql(F.concat_ws(" ", F.coalesce(name, F.lit("")), F.coalesce(url, F.lit("")),
                                F.coalesce(features, F.lit("")), F.coalesce(category, F.lit(""))))
    return (F.when(combat_mg, "combat_mouthguard")
            .when(shop.rlike(r"\bjumia\b") & text.rlike(word_alternation(JUMIA_EXCLUDED_TERMS)), "jumia")
            .when(shop.rlike(r"\bsport-direct\b") & text.rlike(r"(laptop[\s_-]+sleeves?|women)"), "sport_direct"))


def query_patterns_match(query: Column, name: Column) -> Column:
    """True when the name matches every required pattern of its query (or the query has none)."""
    q = F.lower(F.trim(query))
    expr = F.lit(True)
    for key, pats in REQUIRED_NAME_PATTERNS.items():
        cond = F.lit(True)
        for p in pats:
            cond = cond & F.coalesce(name.rlike("(?i)" + p), F.lit(False))
        expr = F.when(q == key, cond).otherwise(expr)
    return expr
