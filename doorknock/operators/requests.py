"""Process any number of selection requests in a fixed number of passes over the contacts.

Requests are never evaluated against individual contacts. Their location and category patterns are joined to the
distinct locations and categories. Each contact is then checked against the keywords requested for its location or, when
there are many keywords, only those with which it shares a trigram. Contacts are reduced to a count or the top N per
location, category and keyword before being joined to the requests.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    isnull,
    least,
    lit,
    lower,
    when,
    xxhash64,
)

from doorknock.functions.keys import has_address
from doorknock.functions.patterns import (
    pattern_to_literal,
    fold_case,
    contains_row_pattern,
    pattern_error_column,
)
from doorknock.functions.text import null_to_empty
from doorknock.operators.blocklist import exclude_blocked, flag_blocked
from doorknock.operators.joins import join_lookup
from doorknock.operators.ordering import top_n_per_group
from doorknock.operators.pattern_join import (
    has_required_trigrams,
    join_patterns,
    search_texts,
)
from doorknock.operators.selection import (
    BATCH_LIMIT,
    conform_contacts,
    filter_has_email,
    build_keyword_text,
)
from doorknock.workspace import (
    get_fixed_partition_count,
    materialize,
    repartition_across_cores,
)

# Requests with the same values in these columns form one selection, which is evaluated once.
SELECTION_COLUMNS = ["location_pattern", "category_pattern", "keyword"]
_CELL_COLUMNS = ["location", "category", "keyword"]
# Salt at most this many of the largest locations. Any smaller one holds under 1/10,000 of the contacts.
_MAX_SALTED_LOCATIONS = 10_000
_MIN_CONTACTS_PER_PART = 512
# Matching this many keywords directly costs about as much as a contact's trigram lookup. Both return the same rows.
_SMALL_KEYWORD_COUNT = 64


def validate_requests(requests: DataFrame) -> DataFrame:
    """Replace null keywords with '' and add a ``reason`` column with any validation errors (null if valid)."""
    requests = requests.withColumn("keyword", null_to_empty("keyword"))
    errors = (
        when(isnull(column), f"no {label} pattern").otherwise(
            concat(lit(f"invalid {label} pattern: "), pattern_error_column(column))
        )
        for label, column in zip(("location", "category", "keyword"), SELECTION_COLUMNS)
    )
    validated = requests.select(
        "request_id", *SELECTION_COLUMNS, concat_ws("; ", *errors).alias("reason")
    )
    return validated.withColumn("reason", expr("nullif(reason, '')"))


def extract_request_patterns(validated_requests: DataFrame) -> DataFrame:
    """Unpivot the location and category patterns of valid requests into ``axis`` and ``pattern`` columns."""
    unpivot_expr = "stack(2, 'location', location_pattern, 'category', category_pattern) AS (axis, pattern)"
    return validated_requests.filter("reason IS NULL").selectExpr(unpivot_expr)


def count_values(contacts: DataFrame) -> DataFrame:
    """Return a materialized table of ``n_contacts`` per ``axis`` (location or category) and distinct ``value``."""
    unpivoted = contacts.selectExpr(
        "stack(2, 'location', location, 'category', category) AS (axis, value)"
    )
    return materialize(
        unpivoted.groupBy("axis", "value").agg(count("*").alias("n_contacts"))
    )


def match_values(value_counts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Join each valid ``pattern`` to the ``count_values`` rows on the same ``axis`` whose ``value`` it matches."""
    return join_patterns(value_counts, patterns.distinct(), within=["axis"])


@dataclass(frozen=True)
class MatchedRequests:
    """The ``contacts``, the validated ``requests``, and the ``values`` matched by the request patterns.

    ``crowds`` is a bounded table of skewed locations, which are salted to spread them across tasks.
    """

    contacts: DataFrame
    requests: DataFrame
    values: DataFrame
    crowds: DataFrame

    @classmethod
    def of(cls, contacts: DataFrame, requests: DataFrame) -> "MatchedRequests":
        """Validate the requests and match their patterns in one pass over the contacts' location and category."""
        validated = materialize(validate_requests(requests))
        value_counts = count_values(contacts)
        return cls(
            contacts,
            validated,
            materialize(
                match_values(value_counts, extract_request_patterns(validated))
            ),
            _find_skewed_locations(value_counts),
        )

    def invalid(self) -> DataFrame:
        """Return the requests that failed validation, with the reason."""
        return self.requests.filter("reason IS NOT NULL").select("request_id", "reason")

    def matches(self) -> DataFrame:
        """Return every ``request_id`` and ``row_id`` pair that matches on location, category and keyword."""
        candidates = self._for_selections(
            self._with_keywords(
                repartition_across_cores(self.contacts, "row_id"), "row_id"
            )
        )
        return self._for_requests(candidates.filter("category_found")).select(
            "request_id", "row_id"
        )

    def batches(
        self,
        blocklist: DataFrame | None,
        limit: int = BATCH_LIMIT,
        strip_keys: bool = False,
    ) -> DataFrame:
        """Return the equivalent of ``select_contacts`` for each valid request, numbered by ``seq``.

        Only ids and emails go through the blocklist check and ranking; details are joined back for the selected rows.
        """
        category_matches = join_lookup(
            repartition_across_cores(self.contacts, "row_id"),
            self._found("category"),
            "category",
            "left_semi",
        )
        candidates = self._with_keywords(
            filter_has_email(category_matches), "row_id", "email"
        )
        eligible = exclude_blocked(candidates, blocklist, strip_keys)
        top_per_cell = top_n_per_group(
            eligible, _CELL_COLUMNS, ["row_id"], limit
        ).select(*_CELL_COLUMNS, "row_id")
        top_per_selection = top_n_per_group(
            self._for_selections(top_per_cell).filter("category_found"),
            SELECTION_COLUMNS,
            ["row_id"],
            limit,
        )
        selected_ids = materialize(
            self._for_requests(top_per_selection).select("request_id", "seq", "row_id")
        )
        selected_contacts = join_lookup(
            selected_ids, conform_contacts(self.contacts, "row_id"), "row_id", "inner"
        )
        return conform_contacts(selected_contacts, "request_id", "seq", "row_id")

    def funnel(self, blocklist: DataFrame, limit: int = BATCH_LIMIT) -> DataFrame:
        """Count the contacts remaining after each filter, per request. Counts are null unless it is ``valid``."""
        keyed_contacts = repartition_across_cores(self.contacts, "row_id").withColumn(
            "email_key", when(has_address(), lower("email"))
        )
        flagged = flag_blocked(
            self._with_keywords(keyed_contacts, "row_id", "email_key"),
            blocklist,
            False,
            nulls_by="row_id",
        )
        cell_counts = flagged.groupBy(_CELL_COLUMNS).agg(
            count("*").alias("n_category"),
            count("email_key").alias("n_email"),
            expr("count_if(email_key IS NOT NULL AND NOT blocked) AS n_unblocked"),
        )
        count_columns = cell_counts.columns[len(_CELL_COLUMNS) :]
        sums = (
            expr(f"sum({name}) FILTER (WHERE category_found) AS {name}")
            for name in count_columns
        )
        selection_counts = (
            self._for_selections(cell_counts)
            .groupBy(SELECTION_COLUMNS)
            .agg(F.sum("n_category").alias("n_keyword"), *sums)
        )
        location_counts = (
            self._found("location")
            .groupBy("location_pattern")
            .agg(F.sum("n_contacts").alias("n_location"))
        )
        funnel = join_lookup(
            join_lookup(self.requests, location_counts, "location_pattern"),
            selection_counts,
            SELECTION_COLUMNS,
        ).selectExpr(
            "request_id",
            "reason IS NULL AS valid",
            *(
                f"if(reason IS NULL, coalesce({name}, 0), NULL) AS {name}"
                for name in ("n_location", "n_keyword", *count_columns)
            ),
        )
        return funnel.withColumn(
            "n_selected", when(col("valid"), least("n_unblocked", lit(limit)))
        )

    def _found(self, axis: str) -> DataFrame:
        axis_values = self.values.filter(col("axis") == axis)
        return axis_values.selectExpr(
            f"value AS {axis}", f"pattern AS {axis}_pattern", "n_contacts"
        )

    def _locations(self) -> DataFrame:
        """Return one row per valid selection and matching location."""
        selections = (
            self.requests.filter("reason IS NULL").select(SELECTION_COLUMNS).distinct()
        )
        return join_lookup(
            self._found("location").drop("n_contacts"),
            selections,
            "location_pattern",
            "inner",
        )

    def _with_keywords(self, contacts: DataFrame, *columns: str) -> DataFrame:
        """Return one row per contact and matching keyword requested for its location, including the empty keyword."""
        location_keywords = (
            self._locations()
            .select("location", "keyword")
            .distinct()
            .withColumn("word", pattern_to_literal("keyword"))
        )
        contact_texts = contacts.select(
            "location", "category", *columns, build_keyword_text(contacts).alias("text")
        )
        keywords = (
            self.requests.filter("reason IS NULL")
            .selectExpr("keyword AS pattern")
            .distinct()
        )
        join_keys = ["location", "part"]
        if keywords.count() > _SMALL_KEYWORD_COUNT:
            location_keywords = location_keywords.withColumn(
                "pattern",
                when(has_required_trigrams("keyword"), col("keyword")).otherwise(""),
            )
            contact_texts = search_texts(contact_texts, keywords)
            join_keys = [*join_keys, "pattern"]
        salted_contacts = self._with_parts(contact_texts).withColumn(
            "part", expr("pmod(xxhash64(row_id), n_parts)")
        )
        location_keywords = materialize(
            self._with_parts(location_keywords).withColumn(
                "part", expr("explode(sequence(0, n_parts - 1))")
            )
        )
        candidates = join_lookup(
            salted_contacts.withColumn("folded", fold_case("text")),
            location_keywords,
            join_keys,
            "inner",
        )
        return candidates.filter(
            contains_row_pattern("text", "folded", "keyword", "word")
        ).select(*_CELL_COLUMNS, *columns)

    def _with_parts(self, df: DataFrame) -> DataFrame:
        """Add ``n_parts``, the number of salt buckets for each row's location."""
        hashed = df.withColumn("place", xxhash64("location"))
        return (
            hashed.join(broadcast(self.crowds), "place", "left")
            .drop("place")
            .fillna({"n_parts": 1})
        )

    def _for_selections(self, df: DataFrame) -> DataFrame:
        """Join rows to selections on location and keyword, flagging category matches in ``category_found``."""
        category_matches = self._found("category").selectExpr(
            "category", "category_pattern", "true AS category_found"
        )
        return join_lookup(
            join_lookup(df, self._locations(), ["location", "keyword"], "inner"),
            category_matches,
            category_matches.columns[:2],
        )

    def _for_requests(self, selection_results: DataFrame) -> DataFrame:
        return join_lookup(
            selection_results,
            self.requests.filter("reason IS NULL"),
            SELECTION_COLUMNS,
            "inner",
        )


def _find_skewed_locations(value_counts: DataFrame) -> DataFrame:
    """Return the hash (``place``) and salt bucket count (``n_parts``) of each of the largest locations."""
    location_counts = value_counts.filter(
        f"axis = 'location' AND value IS NOT NULL AND n_contacts > {_MIN_CONTACTS_PER_PART}"
    )
    largest = location_counts.orderBy(desc("n_contacts"), "value").limit(
        _MAX_SALTED_LOCATIONS
    )
    n_parts = f"least(ceil(n_contacts / {_MIN_CONTACTS_PER_PART}), {get_fixed_partition_count(value_counts.sparkSession)})"
    return largest.selectExpr(
        "xxhash64(value) AS place", f"bigint({n_parts}) AS n_parts"
    )
