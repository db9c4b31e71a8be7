"""Data model for the flat sale record, the raw input tables and the star schema."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
AMOUNT = DecimalType(10, 2)
RATING = DecimalType(3, 1)


@dataclass(frozen=True)
class Field:
    """A field of the sale record. ``required`` fields are NOT NULL when the star schema enforces constraints."""

    name: str
    dtype: DataType
    length: int | None = None
    required: bool = False

    @property
    def is_text(self) -> bool:
        return self.dtype == TEXT

    @property
    def is_integer(self) -> bool:
        return self.dtype in (INT, BIGINT)

    @property
    def is_date(self) -> bool:
        return self.dtype == DATE


# Sale fields in file order, with their types and maximum text lengths.
SALE_FIELDS = (
    Field("id", BIGINT),
    Field("customer_first_name", TEXT, 100, required=True),
    Field("customer_last_name", TEXT, 100, required=True),
    Field("customer_age", INT),
    Field("customer_email", TEXT, 150, required=True),
    Field("customer_country", TEXT, 100),
    Field("customer_postal_code", TEXT, 20),
    Field("customer_pet_type", TEXT, 50),
    Field("customer_pet_name", TEXT, 100, required=True),
    Field("customer_pet_breed", TEXT, 100),
    Field("seller_first_name", TEXT, 100, required=True),
    Field("seller_last_name", TEXT, 100, required=True),
    Field("seller_email", TEXT, 150, required=True),
    Field("seller_country", TEXT, 100),
    Field("seller_postal_code", TEXT, 20),
    Field("product_name", TEXT, 200, required=True),
    Field("product_category", TEXT, 100),
    Field("product_price", AMOUNT),
    Field("product_quantity", INT),
    Field("sale_date", DATE, required=True),
    Field("sale_customer_id", BIGINT),
    Field("sale_seller_id", BIGINT),
    Field("sale_product_id", BIGINT),
    Field("sale_quantity", INT, required=True),
    Field("sale_total_price", AMOUNT, required=True),
    Field("store_name", TEXT, 200, required=True),
    Field("store_location", TEXT, 100),
    Field("store_city", TEXT, 100),
    Field("store_state", TEXT, 100),
    Field("store_country", TEXT, 100),
    Field("store_phone", TEXT, 50),
    Field("store_email", TEXT, 150),
    Field("pet_category", TEXT, 50),
    Field("product_weight", AMOUNT),
    Field("product_color", TEXT, 50),
    Field("product_size", TEXT, 50),
    Field("product_brand", TEXT, 100),
    Field("product_material", TEXT, 100),
    Field("product_description", TEXT),
    Field("product_rating", RATING),
    Field("product_reviews", INT),
    Field("product_release_date", DATE),
    Field("product_expiry_date", DATE),
    Field("supplier_name", TEXT, 200, required=True),
    Field("supplier_contact", TEXT, 100),
    Field("supplier_email", TEXT, 150, required=True),
    Field("supplier_phone", TEXT, 50),
    Field("supplier_address", TEXT),
    Field("supplier_city", TEXT, 100),
    Field("supplier_country", TEXT, 100),
)
FIELDS = {field.name: field for field in SALE_FIELDS}
SALE_COLUMNS = tuple(FIELDS)

# Target columns that are narrower than their staging column: two text widths and the rating's type.
NARROW_LENGTHS = {"product_size": 20, "store_state": 50}
NARROW_RATING = DecimalType(3, 2)

# A sales file name contains one of these markers and ends with the suffix.
SALES_FILE_MARKERS = ("MOCK_DATA", "mock_data")
SALES_FILE_SUFFIX = ".csv"


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def sale_types(names: Iterable[str]) -> dict[str, DataType]:
    """Map the given sale field names to their data types."""
    return {name: FIELDS[name].dtype for name in names}


@dataclass(frozen=True, eq=False)
class Table:
    """A stored table. ``id_column`` is the numeric row id, also used to partition parallel database reads."""

    name: str
    schema: StructType
    id_column: str | None = None


@dataclass(frozen=True, eq=False, kw_only=True)
class Dimension(Table):
    """A dimension table and its three keys.

    The natural key determines whether a row is new. The match key joins sales to the dimension in batch loads.
    The stream key is the narrower key that identifies a row in streaming jobs.
    """

    entity: str
    staged_names: dict[str, str]
    natural_key: tuple[str, ...]
    match_key: tuple[str, ...]
    stream_key: tuple[str, ...]

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(self.staged_names)

    def staged(self, attributes: Iterable[str]) -> list[str]:
        """Return the staging column names for the given attributes."""
        return [self.staged_names[attribute] for attribute in attributes]


def _define_dimension(
    entity: str,
    prefix: str,
    attributes: str,
    natural_key: str,
    match_key: str = "",
    stream_key: str = "",
) -> Dimension:
    """Define a dimension. Each attribute is a sale field, with or without the prefix, or a foreign key."""
    staged_names = {
        name: prefix + name if prefix + name in FIELDS else name
        for name in attributes.split()
    }
    field_types = sale_types(SALE_COLUMNS)
    attribute_types = {
        name: field_types.get(staged_name, BIGINT)
        for name, staged_name in staged_names.items()
    }
    return Dimension(
        name=f"wh_{entity}s",
        schema=schema_of(**{f"{entity}_id": BIGINT}, **attribute_types),
        id_column=f"{entity}_id",
        entity=entity,
        staged_names=staged_names,
        natural_key=tuple(natural_key.split()),
        match_key=tuple((match_key or natural_key).split()),
        stream_key=tuple(stream_key.split()),
    )


STAGING = Table("staged_sales", schema_of(**sale_types(SALE_COLUMNS)), "id")
CSV_RECORDS = Table(
    "csv_records",
    schema_of(file_name=TEXT, record_no=BIGINT, record_text=TEXT),
    "record_no",
)
MESSAGES = Table(
    "sale_messages", schema_of(seq=BIGINT, sent_at=TimestampType(), payload=TEXT), "seq"
)

CUSTOMERS = _define_dimension(
    "customer",
    prefix="customer_",
    attributes="first_name last_name age email country postal_code",
    natural_key="first_name last_name email age country",
    stream_key="email",
)
PETS = _define_dimension(
    "pet",
    prefix="customer_",
    attributes="customer_id pet_type pet_name pet_breed",
    natural_key="customer_id pet_name pet_breed",
)
SELLERS = _define_dimension(
    "seller",
    prefix="seller_",
    attributes="first_name last_name email country postal_code",
    natural_key="first_name last_name email country",
    stream_key="email",
)
PRODUCTS = _define_dimension(
    "product",
    prefix="product_",
    attributes="name category price weight color size brand material description rating reviews "
    "release_date expiry_date pet_category",
    natural_key="name category price weight color size brand material description rating reviews "
    "release_date expiry_date",
    match_key="name brand category price weight material",
    stream_key="name brand",
)
STORES = _define_dimension(
    "store",
    prefix="store_",
    attributes="name location city state country phone email",
    natural_key="name location city country",
    stream_key="name location",
)
SUPPLIERS = _define_dimension(
    "supplier",
    prefix="supplier_",
    attributes="name contact email phone address city country",
    natural_key="name contact email",
)

FACT_DIMENSIONS = (CUSTOMERS, SELLERS, PRODUCTS, STORES, SUPPLIERS)
DIMENSIONS = (CUSTOMERS, PETS, SELLERS, PRODUCTS, STORES, SUPPLIERS)
STREAM_KEYED_DIMENSIONS = (CUSTOMERS, SELLERS, PRODUCTS, STORES)
STREAM_KEY_FIELDS = tuple(
    name for dim in STREAM_KEYED_DIMENSIONS for name in dim.staged(dim.stream_key)
)

SALES = Table(
    "wh_sales",
    schema_of(
        sale_id=BIGINT,
        **{dim.id_column: BIGINT for dim in FACT_DIMENSIONS},
        sale_date=DATE,
        quantity=INT,
        total_price=AMOUNT,
        unit_price=AMOUNT,
    ),
    "sale_id",
)
