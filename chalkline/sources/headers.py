"""Mappings from source file headers to internal column names."""

from chalkline.columns import RATIO_COLUMNS, RESULT_COLUMNS

RESULT_HEADERS = {column: column for column in RESULT_COLUMNS} | {
    "name": "school_name",
    "type": "test_type",
}

DIRECTORY_HEADERS = {
    "School Name": "school_name",
    "County Name [Public School] 2024-25": "county_name",
    "Location City [Public School] 2024-25": "city",
} | {
    f"Pupil/Teacher Ratio [Public School] {year}-{(year + 1) % 100:02d}": column
    for year, column in RATIO_COLUMNS.items()
}

CRIME_HEADERS = {
    "Area Name": "area_name",
    "Area Type": "area_type",
    "Year": "crime_year",
    "Violent Crime Total": "violent_crime_total",
    "Murder and nonnegligent manslaughter": "murder",
    "Rape": "rape",
    "Robbery": "robbery",
    "Aggravated assault": "aggravated_assault",
    "Property Crime Total": "property_crime_total",
    "Burglary": "burglary",
    "Larceny-theft": "larceny_theft",
    "Motor vehicle theft": "motor_vehicle_theft",
    "Arson": "arson",
}
