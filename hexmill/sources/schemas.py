"""Explicit input schemas, which avoid an extra pass over the data for schema inference."""

ACCESS_LOG = "value string, log_file string"

IP_RANGES = "ip_start bigint, ip_end bigint, loc string"

COUNTRIES = "country string, region string, area bigint, gdp double, birthrate string, deathrate string"

# Maps each column name to its header in the country CSV.
COUNTRY_HEADERS = {
    "country": "Country",
    "region": "Region",
    "area": "Area (sq. mi.)",
    "gdp": "GDP ($ per capita)",
    "birthrate": "Birthrate",
    "deathrate": "Deathrate",
}

AIRPORTS = (
    "id bigint, name string, city string, country string, iata string, icao string, "
    "latitude double, longitude double, altitude int, timezone string, dst string, tz string, "
    "type string, source string"
)

# National airport files use these column names in upper case as headers.
NATIONAL_AIRPORTS = (
    "iata_code string, airport string, city string, state string, country string, "
    "latitude double, longitude double"
)

AIR_READINGS = (
    "sensors_id string, location_id bigint, datetime string, parameter string, units string, "
    "value string, delivered_at timestamp"
)

AIR_LOCATIONS = (
    "id bigint, name string, locality string, country struct<code: string, name: string>, "
    "sensors array<struct<id: bigint, name: string>>"
)

TICKER_MESSAGE = (
    "trade_id bigint, product_id string, side string, price double, last_size double, "
    "best_bid double, best_ask double, time timestamp"
)
TICKS = f"{TICKER_MESSAGE}, received_at timestamp"

HEARTBEAT_MESSAGE = "last_trade_id bigint, product_id string, time timestamp"
HEARTBEATS = f"{HEARTBEAT_MESSAGE}, received_at timestamp"

BOOK_SIDE = "array<struct<price: double, size: double>>"

ORDER_BOOKS = (
    "book_seq bigint, symbol string, timestamp timestamp, "
    f"bids {BOOK_SIDE}, asks {BOOK_SIDE}, reset boolean"
)

TOPIC_RECORDS = "msg_offset bigint, value string, received_at timestamp"

PAGE_NODES = "id bigint, page_name string, page_type string"

PAGE_LINKS = "id_1 bigint, id_2 bigint"

# Schemas of the stored raw tables, keyed by table name.
TABLES = {
    "access_log": ACCESS_LOG,
    "ip_ranges": IP_RANGES,
    "countries": COUNTRIES,
    "airports": AIRPORTS,
    "air_readings": AIR_READINGS,
    "air_locations": AIR_LOCATIONS,
    "ticks": TICKS,
    "heartbeats": HEARTBEATS,
    "order_books": ORDER_BOOKS,
    "book_messages": TOPIC_RECORDS,
    "page_nodes": PAGE_NODES,
    "page_links": PAGE_LINKS,
}
