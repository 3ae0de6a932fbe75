"""Queries on vehicle lookup API responses."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.plans import vehicles
from tarnflow.queries import sql_parts as sql
from tarnflow.queries.inputs import create_lake, table
from tarnflow.sources.writers import store


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "vehicle_responses")


def api_record_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record per vehicle, the success messages and the rejected responses."""
    vehicle_store = vehicles.VehicleStore(
        spark, create_lake(spark).path("current", "vehicles")
    )
    vehicle_store.ingest(_read_responses(spark, data_dir))
    return vehicle_store.records.read()


API_RECORD_INGEST_SQL = f"WITH {sql.VEHICLES} SELECT * FROM vehicles"


def api_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected responses separately and return the rejects with reasons."""
    path = create_lake(spark).path("checked", "vehicle_responses")
    _, rejected_df = vehicles.route_responses(_read_responses(spark, data_dir), path)
    return rejected_df.select(*vehicles.REJECT_FIELDS)


API_RECORD_REJECTS_SQL = f"""
WITH {sql.VEHICLES}
SELECT response_id, registration, status_code, reason, payload
FROM responses WHERE reason IS NOT NULL
"""


def route_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each distinct response as accepted for storage or rejected."""
    validated_df = vehicles.validate_responses(_read_responses(spark, data_dir))
    return validated_df.selectExpr(
        "response_id", "status_code", "reason IS NULL AS accepted"
    ).distinct()


ROUTE_BY_STATUS_SQL = f"""
WITH {sql.VEHICLES} SELECT response_id, status_code, reason IS NULL AS accepted FROM responses
"""


def json_extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the typed attributes of each distinct accepted response."""
    return vehicles.get_accepted_records(_read_responses(spark, data_dir)).distinct()


JSON_EXTRACT_FIELDS_SQL = f"WITH {sql.VEHICLES} SELECT * FROM accepted"

_MESSAGE_SQL = """
    concat('A ', year_of_manufacture, ' ', colour, ' ', make, ' has been added to vehicles on ',
           strftime(received_at, '%Y-%m-%dT%H:%M:%S.%gZ')) AS message"""


def success_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the success message for each distinct accepted response."""
    records = vehicles.get_accepted_records(_read_responses(spark, data_dir))
    return vehicles.build_success_messages(records).distinct()


SUCCESS_MESSAGES_SQL = (
    f"WITH {sql.VEHICLES} SELECT response_id, {_MESSAGE_SQL} FROM accepted"
)


def format_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the success message for each vehicle's latest record."""
    return vehicles.build_success_messages(
        vehicles.get_latest_records(_read_responses(spark, data_dir))
    )


FORMAT_MESSAGE_SQL = (
    f"WITH {sql.VEHICLES} SELECT response_id, {_MESSAGE_SQL} FROM vehicles"
)

_TYPED_ITEM_SQL = """
    '{' || concat_ws(',',
        '"make":{"S":' || to_json(make) || '}',
        '"yearOfManufacture":{"N":"' || year_of_manufacture || '"}',
        '"engineCapacity":{"N":"' || engine_capacity || '"}',
        '"co2Emissions":{"N":"' || co2_emissions || '"}',
        '"fuelType":{"S":' || to_json(fuel_type) || '}',
        '"markedForExport":{"BOOL":' || marked_for_export || '}',
        '"colour":{"S":' || to_json(colour) || '}') || '}' AS item"""


def typed_item_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest vehicle records as JSON Lines of keys and DynamoDB-style typed items."""
    items = vehicles.build_typed_items(
        vehicles.get_latest_records(_read_responses(spark, data_dir))
    )
    return store(items, create_lake(spark).path("exports", "vehicle_items"), "json")


TYPED_ITEM_EXPORT_SQL = (
    f"WITH {sql.VEHICLES} SELECT registration, {_TYPED_ITEM_SQL} FROM vehicles"
)


def typed_item_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each distinct accepted response as a DynamoDB-style typed item."""
    return vehicles.build_typed_items(
        json_extract_fields(spark, data_dir), key="response_id"
    )


TYPED_ITEM_JSON_SQL = (
    f"WITH {sql.VEHICLES} SELECT response_id, {_TYPED_ITEM_SQL} FROM accepted"
)


def vehicle_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit log of the attribute changes in each accepted response."""
    return vehicles.detect_attribute_changes(_read_responses(spark, data_dir))


VEHICLE_CHANGES_SQL = f"WITH {sql.VEHICLES}" + " UNION ALL ".join(
    f"""
    SELECT response_id, '{field}' AS field, registration,
           lag({column}::VARCHAR) OVER history AS old_value, {column}::VARCHAR AS new_value
    FROM accepted
    WINDOW history AS (PARTITION BY registration ORDER BY received_at, response_id)
    QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value"""
    for field, (column, _) in vehicles.ATTRIBUTES.items()
)


def vehicle_emissions_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest vehicle records by make and fuel type, with subtotals."""
    return vehicles.build_emissions_cube(
        vehicles.get_latest_records(_read_responses(spark, data_dir))
    )


VEHICLE_EMISSIONS_CUBE_SQL = f"""
WITH {sql.VEHICLES}
SELECT ['make_fuel', 'make', 'fuel', 'all'][grouping(make, fuel_type) + 1] AS level, make,
       fuel_type, count(*) AS vehicles, count(co2_emissions) AS rated,
       count(*) FILTER (marked_for_export) AS exported, avg(co2_emissions) AS mean_co2
FROM vehicles GROUP BY CUBE (make, fuel_type) HAVING count(*) > 0
"""
