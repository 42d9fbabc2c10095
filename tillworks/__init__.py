"""Turn a web shop's messy order data into clean tables, reports and scores with Spark."""
