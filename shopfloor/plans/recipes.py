"""Product recipes and per-line modifiers: decoding id lists into components.

Recipes and modifiers are comma-separated component ids. They are parsed once
into ``array<int>`` and handled with array functions. Names of a line's components are
looked up in one small map, so lines are shuffled once, to number them, and never
multiplied by their components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.cleaning import id_list
from shopfloor.operators.lookup import checked_broadcast
from shopfloor.operators.partitions import partitions_for
from shopfloor.plans.delivery import clean_order_lines, delivered_lines


def parsed_recipes(pizza_recipes: DataFrame) -> DataFrame:
    """``pizza_id`` and its component ids in ascending order (``array<int>``)."""
    return pizza_recipes.select("pizza_id", F.array_sort(id_list("toppings")).alias("recipe"))


def render_ids(col) -> F.Column:
    """Ids joined with ', '."""
    return F.array_join(F.transform(col, lambda x: x.cast("string")), ", ")


def standard_recipes(pizza_recipes: DataFrame, pizza_toppings: DataFrame,
                     pizza_names: DataFrame) -> DataFrame:
    """Each recipe's ids in ascending order and the names of the known ones, same order."""
    recipes = parsed_recipes(pizza_recipes)
    items = recipes.select("pizza_id", F.posexplode_outer("recipe").alias("pos", "topping_id"))
    named = items.join(checked_broadcast(pizza_toppings), "topping_id", "left")
    grouped = named.groupBy("pizza_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("topping_id").isNotNull(),
                                           F.struct("pos", "topping_id", "topping_name")))).alias("_items"))
    names = checked_broadcast(pizza_names.select("pizza_id", "pizza_name"))
    return grouped.join(names, "pizza_id", "left").select(
        "pizza_id", "pizza_name",
        render_ids(F.transform("_items", lambda x: x["topping_id"])).alias("ids"),
        F.array_join(F.transform("_items", lambda x: x["topping_name"]), ", ").alias("names"))


def _modifier_frequency(customer_orders: DataFrame, pizza_toppings: DataFrame, column: str,
                        out: str) -> DataFrame:
    ids = clean_order_lines(customer_orders).select(F.explode(column).alias("topping_id"))
    counts = ids.groupBy("topping_id").agg(F.count(F.lit(1)).alias(out))
    return counts.join(checked_broadcast(pizza_toppings), "topping_id") \
        .select("topping_id", "topping_name", out)


def extras_frequency(customer_orders: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """How often each known component was requested as an extra (every line, repeats count)."""
    return _modifier_frequency(customer_orders, pizza_toppings, "extras", "total_requested")


def exclusions_frequency(customer_orders: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """How often each known component was excluded (every line, repeats count)."""
    return _modifier_frequency(customer_orders, pizza_toppings, "exclusions", "total_excluded")


def numbered_lines(customer_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Parsed lines of known products with ``line_no`` 1.. per order.

    Lines are numbered by product id, then exclusions, then extras (arrays compare
    element by element), which gives identical lines consecutive numbers.
    """
    names = checked_broadcast(pizza_names.select("pizza_id", "pizza_name"))
    lines = clean_order_lines(customer_orders.repartition(partitions_for(customer_orders), "order_id")).join(names, "pizza_id")
    w = Window.partitionBy("order_id").orderBy("pizza_id", "exclusions", "extras")
    return lines.withColumn("line_no", F.row_number().over(w).cast("int"))


def known_components(pizza_toppings: DataFrame) -> F.Column:
    """All components as one map from id to names, each with its alphabetical key ``k``."""
    named = pizza_toppings.filter(F.col("topping_id").isNotNull() & F.col("topping_name").isNotNull()).groupBy("topping_id") \
        .agg(F.collect_list(F.struct(name_sort_key("topping_name").alias("k"), F.col("topping_name").alias("name"))).alias("names"))
    return named.agg(F.map_from_entries(F.collect_list(F.struct("topping_id", "names")))).scalar()


def components_of(ids, known: str) -> F.Column:
    """The components with these ids in the same order, unknown ones left out; ``known`` comes from ``known_components``."""
    return F.flatten(F.array_compact(F.transform(ids, lambda i: F.try_element_at(known, i))))


def line_descriptions(customer_orders: DataFrame, pizza_names: DataFrame,
                      pizza_toppings: DataFrame) -> DataFrame:
    """'Name - Exclude a, b - Extra c' for every ordered line; unknown ids omitted."""
    lines = numbered_lines(customer_orders, pizza_names).withColumn("_known", known_components(pizza_toppings)) \
        .withColumns({column: components_of(column, "_known")["name"] for column in ("exclusions", "extras")})

    def part(column: str, label: str):
        return F.when(F.size(column) > 0, F.concat(F.lit(label), F.array_join(column, ", "))).otherwise(F.lit(""))

    return lines.select("order_id", "line_no",
                        F.concat(F.col("pizza_name"), part("exclusions", " - Exclude "), part("extras", " - Extra "))
                        .alias("description"))


def name_sort_key(col) -> F.Column:
    """Alphabetical key: lower-cased, spaces and punctuation removed."""
    return F.regexp_replace(F.lower(col), r"[\s\p{Punct}]", "")


def line_ingredients(customer_orders: DataFrame, pizza_names: DataFrame, pizza_recipes: DataFrame,
                     pizza_toppings: DataFrame) -> DataFrame:
    """Alphabetical components of each line: recipe minus exclusions plus extras, 'Nx' for repeats."""
    lines = numbered_lines(customer_orders, pizza_names) \
        .join(checked_broadcast(parsed_recipes(pizza_recipes)), "pizza_id", "left")
    recipe = F.coalesce("recipe", F.array().cast("array<int>"))
    ids = F.concat(F.filter(recipe, lambda x: ~F.array_contains("exclusions", x)), F.col("extras"))
    listed = lines.withColumn("_known", known_components(pizza_toppings)) \
        .withColumn("_all", F.array_sort(components_of(ids, "_known")))

    def rendered(component: F.Column) -> F.Column:
        n = F.size("_all") - F.size(F.array_remove("_all", component))
        return F.when(n >= 2, F.concat(n.cast("string"), F.lit("x"), component["name"])).otherwise(component["name"])

    return listed.select("order_id", "line_no", "pizza_name",
                         F.array_join(F.transform(F.array_distinct("_all"), rendered), ", ").alias("ingredients"))


def ingredient_usage(customer_orders: DataFrame, runner_orders: DataFrame, pizza_recipes: DataFrame,
                     pizza_toppings: DataFrame, effective_only: bool = False) -> DataFrame:
    """Net quantity of each known component over delivered lines.

    Recipe and extra occurrences count +1, exclusions -1 (also when the component
    is not in that recipe). With ``effective_only`` an exclusion only removes
    recipe components, matching the per-line ingredient lists. Every line emits
    (id, weight) pairs that are summed by partial aggregation in the same stage.
    """
    lines = clean_order_lines(delivered_lines(customer_orders, runner_orders)) \
        .join(checked_broadcast(parsed_recipes(pizza_recipes)), "pizza_id", "left")
    recipe = F.coalesce("recipe", F.array().cast("array<int>"))

    def weighted(arr, w):
        return F.transform(arr, lambda x: F.struct(x.alias("id"), F.lit(w).alias("w")))

    if effective_only:
        kept = F.filter(recipe, lambda x: ~F.array_contains("exclusions", x))
        terms = F.concat(weighted(kept, 1), weighted("extras", 1))
    else:
        terms = F.concat(weighted(recipe, 1), weighted("extras", 1), weighted("exclusions", -1))
    pairs = lines.select(F.explode(terms).alias("t")).select(F.col("t.id").alias("topping_id"), "t.w")
    totals = pairs.groupBy("topping_id").agg(F.sum("w").cast("long").alias("total"))
    return totals.join(checked_broadcast(pizza_toppings), "topping_id") \
        .select("topping_id", "topping_name", "total")


def add_product(pizza_names: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame,
                pizza_id: int = 15, pizza_name: str = "Supreme", price=None) -> tuple[DataFrame, DataFrame]:
    """Upsert a product that uses every component; returns the new (products, recipes) tables.

    The product row replaces any row with the same id; its recipe lists every
    component id ascending. Stored recipes are re-rendered as ascending ids.
    """
    spark = pizza_names.sparkSession
    new_product = spark.createDataFrame([(pizza_id, pizza_name, price)], pizza_names.schema)
    products = pizza_names.filter(F.col("pizza_id") != pizza_id).unionByName(new_product)
    everything = pizza_toppings.agg(F.array_sort(F.collect_list("topping_id")).alias("recipe")) \
        .select(F.lit(pizza_id).cast("int").alias("pizza_id"), "recipe")
    recipes = parsed_recipes(pizza_recipes).filter(F.col("pizza_id") != pizza_id).unionByName(everything) \
        .select("pizza_id", render_ids("recipe").alias("toppings"))
    return products, recipes


def product_catalogue(products: DataFrame, recipes: DataFrame) -> DataFrame:
    """Products with their recipe text (NULL when a product has no recipe)."""
    rendered = recipes.select("pizza_id", render_ids(F.array_sort(id_list("toppings"))).alias("toppings"))
    return products.join(rendered, "pizza_id", "left").select("pizza_id", "pizza_name", "price", "toppings")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PARSE = """CASE WHEN {c} IS NULL OR {c} IN ('', 'null') THEN []::INTEGER[]
         ELSE list_filter(list_transform(string_split({c}, ','), lambda x: TRY_CAST(trim(x) AS INTEGER)),
                          lambda x: x IS NOT NULL) END"""

_NAMES = """tm AS (SELECT map(list(topping_id), list(topping_name)) AS m FROM pizza_toppings)"""

_NUMBERED = f"""nl AS (
  SELECT c.order_id, c.pizza_id, n.pizza_name,
         {_PARSE.format(c='c.exclusions')} AS exclusions, {_PARSE.format(c='c.extras')} AS extras
  FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY order_id ORDER BY pizza_id, exclusions, extras) AS INTEGER)
            AS line_no
  FROM nl)"""

STANDARD_RECIPES_SQL = f"""WITH {_NAMES},
r AS (SELECT pizza_id, list_sort({_PARSE.format(c='toppings')}) AS ids FROM pizza_recipes)
SELECT r.pizza_id, n.pizza_name, array_to_string(r.ids, ', ') AS ids,
       array_to_string(list_filter(list_transform(r.ids, lambda x: tm.m[x]), lambda x: x IS NOT NULL), ', ') AS names
FROM r CROSS JOIN tm LEFT JOIN pizza_names n ON r.pizza_id = n.pizza_id
"""

EXTRAS_FREQUENCY_SQL = f"""
SELECT t.topping_id, t.topping_name, count(*) AS total_requested
FROM (SELECT unnest({_PARSE.format(c='extras')}) AS id FROM customer_orders) e
JOIN pizza_toppings t ON e.id = t.topping_id
GROUP BY t.topping_id, t.topping_name
"""

EXCLUSIONS_FREQUENCY_SQL = f"""
SELECT t.topping_id, t.topping_name, count(*) AS total_excluded
FROM (SELECT unnest({_PARSE.format(c='exclusions')}) AS id FROM customer_orders) e
JOIN pizza_toppings t ON e.id = t.topping_id
GROUP BY t.topping_id, t.topping_name
"""

LINE_DESCRIPTIONS_SQL = f"""WITH {_NAMES}, {_NUMBERED},
named AS (
  SELECT order_id, line_no, pizza_name,
         list_filter(list_transform(exclusions, lambda x: tm.m[x]), lambda x: x IS NOT NULL) AS ex,
         list_filter(list_transform(extras, lambda x: tm.m[x]), lambda x: x IS NOT NULL) AS ad
  FROM numbered CROSS JOIN tm)
SELECT order_id, line_no,
       pizza_name
       || CASE WHEN len(ex) > 0 THEN ' - Exclude ' || array_to_string(ex, ', ') ELSE '' END
       || CASE WHEN len(ad) > 0 THEN ' - Extra ' || array_to_string(ad, ', ') ELSE '' END AS description
FROM named
"""

LINE_INGREDIENTS_SQL = f"""WITH {_NUMBERED},
rec AS (SELECT pizza_id, {_PARSE.format(c='toppings')} AS recipe FROM pizza_recipes),
comp AS (
  SELECT n.order_id, n.line_no, n.pizza_name,
         list_concat(list_filter(coalesce(r.recipe, []::INTEGER[]), lambda x: NOT list_contains(n.exclusions, x)),
                     n.extras) AS ids
  FROM numbered n LEFT JOIN rec r ON n.pizza_id = r.pizza_id),
each AS (SELECT order_id, line_no, pizza_name, unnest(ids) AS id FROM comp),
counted AS (
  SELECT e.order_id, e.line_no, t.topping_name AS name, count(*) AS k
  FROM each e JOIN pizza_toppings t ON e.id = t.topping_id GROUP BY 1, 2, 3),
rendered AS (
  SELECT order_id, line_no,
         string_agg(CASE WHEN k >= 2 THEN CAST(k AS VARCHAR) || 'x' || name ELSE name END, ', '
                    ORDER BY regexp_replace(lower(name), '[[:space:][:punct:]]', '', 'g'), name) AS ingredients
  FROM counted GROUP BY order_id, line_no)
SELECT c.order_id, c.line_no, c.pizza_name, coalesce(r.ingredients, '') AS ingredients
FROM comp c LEFT JOIN rendered r ON c.order_id = r.order_id AND c.line_no = r.line_no
"""

INGREDIENT_USAGE_SQL = f"""
WITH dl AS (
  SELECT c.pizza_id, {_PARSE.format(c='c.exclusions')} AS exclusions, {_PARSE.format(c='c.extras')} AS extras
  FROM customer_orders c
  WHERE c.order_id IN (SELECT order_id FROM runner_orders
                       WHERE cancellation IS NULL OR cancellation IN ('', 'null'))),
rec AS (SELECT pizza_id, {_PARSE.format(c='toppings')} AS recipe FROM pizza_recipes),
terms AS (
  SELECT unnest(r.recipe) AS id, 1 AS w FROM dl JOIN rec r ON dl.pizza_id = r.pizza_id
  UNION ALL SELECT unnest(extras), 1 FROM dl
  UNION ALL SELECT unnest(exclusions), -1 FROM dl)
SELECT t.topping_id, t.topping_name, CAST(sum(w) AS BIGINT) AS total
FROM terms JOIN pizza_toppings t ON terms.id = t.topping_id
GROUP BY t.topping_id, t.topping_name
"""

ADD_PRODUCT_SQL = f"""
WITH products AS (
  SELECT pizza_id, pizza_name, price FROM pizza_names WHERE pizza_id <> 15
  UNION ALL SELECT 15, 'Supreme', CAST(NULL AS DECIMAL(18,2))),
recipes AS (
  SELECT pizza_id, array_to_string(list_sort({_PARSE.format(c='toppings')}), ', ') AS toppings
  FROM pizza_recipes WHERE pizza_id <> 15
  UNION ALL SELECT 15, array_to_string(list_sort(list(topping_id)), ', ') FROM pizza_toppings)
SELECT p.pizza_id, p.pizza_name, p.price, r.toppings
FROM products p LEFT JOIN recipes r ON p.pizza_id = r.pizza_id
"""
