"""Column expressions that build URLs, headers and GraphQL payloads for storefront requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    create_map,
    lit,
    lower,
    map_concat,
    map_filter,
    map_from_entries,
    nullif,
    regexp_extract,
    struct,
    substring_index,
    to_json,
    upper,
    url_encode,
    when,
)

# Page sizes, HTTP methods and default headers expected by the storefronts.
REST_PAGE_SIZE = 24
GRAPHQL_PAGE_SIZE = 100
SUPPORTED_METHODS = ("GET", "POST")
DEFAULT_HEADERS = {"Content-Type": "application/json", "User-Agent": "Mozilla/5.0"}

# REST endpoint that returns the full category list without pagination.
REST_CATEGORY_ENDPOINT = "/api/classifications/web?take=-1&storeType="

# Fields selected for each GraphQL category.
CATEGORY_FIELDS = """
    reference name shortName slug path categoryNamesPath photoUrl imageUrl level boost
    active hasChildren isAvailableInHome isFeatured isAssociatedToCatalog""".split()

# Initial queries of a GraphQL run: the category tree (four levels deep) and the home page.
CATEGORY_TREE_QUERY = """
query GetCategoryTree($getCategoryInput: GetCategoryInput!) {
  getCategory(getCategoryInput: $getCategoryInput) {
    FIELDS subCategories { FIELDS subCategories { FIELDS subCategories { FIELDS } } }
  }
}""".replace("FIELDS", " ".join(CATEGORY_FIELDS))
HOME_PAGE_QUERY = (
    "query getDynamicHome($getDynamicHomeInput: GetDynamicHomeInput!) { "
    "getDynamicHome(getDynamicHomeInput: $getDynamicHomeInput) }"
)


def request_method(method: Column | str) -> Column:
    """Return the HTTP method in uppercase, defaulting to GET when null."""
    return coalesce(upper(method), lit("GET"))


def request_headers(entries: Column | str) -> Column:
    """Merge (name, value) entries into a map of ``DEFAULT_HEADERS``. Later entries override earlier ones."""
    defaults = array(
        *[
            struct(lit(k).alias("name"), lit(v).alias("value"))
            for k, v in DEFAULT_HEADERS.items()
        ]
    )
    overrides = F.filter(
        entries, lambda entry: entry["name"].isNotNull() & entry["value"].isNotNull()
    )

    def upsert_header(headers: Column, entry: Column) -> Column:
        other_headers = map_filter(headers, lambda name, _: name != entry["name"])
        return map_concat(other_headers, create_map(entry["name"], entry["value"]))

    default_map = map_from_entries(defaults).cast("map<string,string>")
    return coalesce(aggregate(overrides, default_map, upsert_header), default_map)


def page_offset(page_number: Column, page_size: int = REST_PAGE_SIZE) -> Column:
    """Return the record offset of a REST page. It advances by the full page size, even after a partial page."""
    return (page_number.cast("bigint") - 1) * page_size


def offset_url(
    base_url: Column, slug: Column, page_number: Column, page_size: int = REST_PAGE_SIZE
) -> Column:
    """Build the URL for one page of a REST category."""
    skip = page_offset(page_number, page_size).cast("string")
    return concat(
        base_url,
        lit(f"?take={page_size}&skip="),
        skip,
        lit("&classificationName="),
        url_encode(slug),
    )


def page_url(url: Column, page_number: Column) -> Column:
    """Build the URL for one page of an HTML category, keeping the query string and dropping the fragment."""
    base_url = substring_index(url, "#", 1)
    separator = when(base_url.contains("?"), "&").otherwise("?")
    return concat(base_url, separator, lit("pageindex="), page_number.cast("string"))


def url_host(url: Column) -> Column:
    """Extract the lowercase authority (from the first ``://`` to the path, query or fragment), or null if empty."""
    return nullif(lower(regexp_extract(url, "://([^/?#]*)", 1)), lit(""))


def absolute_url(url: Column, base_url: Column) -> Column:
    """Resolve a root-relative menu link against the scheme and host of ``base_url``. Other URLs are unchanged."""
    return when(
        url.rlike("^/(?!/)"),
        concat(regexp_extract(base_url, "^[^/]*//[^/?#]*", 0), url),
    ).otherwise(url)


def _literal_struct(**fields: Column | str | int) -> Column:
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def graphql_operation(name: str, variables: Column, query: Column | str) -> Column:
    """Serialize a GraphQL operation to JSON. Null fields are sent as JSON null."""
    operation = _literal_struct(operationName=name, variables=variables, query=query)
    return to_json(operation, {"ignoreNullFields": "false"})


def graphql_payload(*operations: Column) -> Column:
    """Build a POST body that batches the given operations."""
    return concat(lit("["), concat_ws(",", *operations), lit("]"))


def product_payload(
    category: Column,
    page_number: Column,
    client_id: Column,
    store_reference: Column,
    query: Column,
    page_size: int = GRAPHQL_PAGE_SIZE,
) -> Column:
    """Build the payload that requests one page of a category's products."""
    page_input = _literal_struct(
        categoryReference=category,
        categoryId="null",
        clientId=client_id,
        storeReference=store_reference,
        currentPage=page_number,
        pageSize=page_size,
        filters=struct(),
        googleAnalyticsSessionId="",
    )
    return graphql_payload(
        graphql_operation(
            "GetProductsByCategory",
            _literal_struct(getProductsByCategoryInput=page_input),
            query,
        )
    )


def category_payload(
    client_id: Column,
    store_reference: Column,
    tree_query: str = CATEGORY_TREE_QUERY,
    home_query: str = HOME_PAGE_QUERY,
) -> Column:
    """Build the payload that fetches a store's category tree and home page in a single request."""
    tree_input = _literal_struct(clientId=client_id, storeReference=store_reference)
    home_input = _literal_struct(
        breakpointId="medium",
        storeReference=store_reference,
        targetType="WEB",
        clientId=client_id,
    )
    return graphql_payload(
        graphql_operation(
            "GetCategoryTree", _literal_struct(getCategoryInput=tree_input), tree_query
        ),
        graphql_operation(
            "getDynamicHome",
            _literal_struct(getDynamicHomeInput=home_input),
            home_query,
        ),
    )
