"""Jobs over a landing folder.

Each job takes a SparkSession and the folder holding the landing tables and
returns a DataFrame; nothing is collected to the driver.
"""
