"""The built-in food vocabulary, for callers who bring no keyword table of their own."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, struct, when

from tillroll.functions.columns import ColumnOrName, as_column

NON_FOOD = "Non-food"

# Portuguese keywords of each food type, spelled as tills print them. The types are tried in this
# order, and the first with a keyword inside the description wins.
VOCABULARY: Mapping[str, Sequence[str]] = {
    NON_FOOD: (
        "amac.downy",
        "esponja",
        "papel hig",
        "det.liq",
        "sab liq",
        "limpador",
        "colgate",
        "vela",
        "toalha",
        "algodao",
        "abs",
        "antartica",
        "isquiero",
        "suporte",
        "coador",
        "pinça",
        "lixa",
        "alicate",
        "cortador",
        "perfume",
        "desodorante",
        "sabonete",
        "pente",
        "escova",
        "gel",
        "repelente",
        "pasta",
        "creme",
        "shampoo",
        "condicionador",
    ),
    "Vegetable": (
        "berinjela",
        "cebola",
        "cenoura",
        "tomate",
        "abobora",
        "pepino",
        "rucula",
        "batata",
        "alface",
        "brocolis",
        "repolho",
        "beterraba",
        "mandioquinha",
    ),
    "Meat": (
        "bife",
        "file",
        "coxinha",
        "chuleta",
        "bacon",
        "patinho",
        "peito",
        "frango",
        "carne",
        "coxa",
        "linguiça",
        "guisado",
        "atum",
    ),
    "Dairy": (
        "leite",
        "iogurte",
        "queijo",
        "mussarela",
        "nata",
        "margarina",
        "manteiga",
        "q.lanche",
    ),
    "Beverage": (
        "coca-cola",
        "agua",
        "suco",
        "cha",
        "energi",
        "monster",
        "cafe",
        "nescafe",
        "vinho",
        "cerveja",
        "guarana",
        "dolce gusto",
    ),
    "Seasoning": (
        "tempero",
        "molho",
        "sazon",
        "mostarda",
        "catchup",
        "sal",
        "oregano",
        "paprica",
        "chimichurri",
        "cominho",
        "coentro",
        "maionese",
        "ext.elefante",
        "vinagre",
    ),
    "Grain": (
        "arroz",
        "feijao",
        "farinha",
        "massa",
        "pao",
        "bolo",
        "tapioca",
        "milho",
        "lentilha",
        "aveia",
        "grao",
        "far.maria",
        "feij.pto",
    ),
    "Snack": (
        "biscoito",
        "chocolate",
        "snickers",
        "bombom",
        "paodequeijo",
        "gelatina",
        "dulce",
        "doce",
        "barra",
        "cookie",
        "pipoca",
    ),
    "Fruit": (
        "banana",
        "laranja",
        "maca",
        "abacaxi",
        "pera",
        "uva",
        "mamão",
        "goiaba",
        "manga",
        "kiwi",
        "ameixa",
        "bergamota",
        "tangerina",
        "caqui",
        "caju",
        "morango",
    ),
}

# The types in the order that reports show them.
FOOD_TYPES = (
    *(food_type for food_type in VOCABULARY if food_type != NON_FOOD),
    NON_FOOD,
)


def get_food_flag(food_type: str) -> str:
    """The ``is_food`` value that goes with a food type."""
    return "No" if food_type == NON_FOOD else "Yes"


def classify_description(
    lowered: ColumnOrName, vocabulary: Mapping[str, Sequence[str]] = VOCABULARY
) -> Column:
    """``struct<is_food, food_type>`` for a lower-cased description, from built-in functions."""

    def labelled(food_type: str) -> Column:
        is_food = lit(get_food_flag(food_type)).alias("is_food")
        return struct(is_food, lit(food_type).alias("food_type"))

    text = as_column(lowered)
    candidates = [
        when(
            reduce(operator.or_, map(text.contains, words), lit(False)),
            labelled(food_type),
        )
        for food_type, words in vocabulary.items()
    ]
    return coalesce(*candidates, labelled(NON_FOOD))
