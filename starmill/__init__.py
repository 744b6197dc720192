"""A bronze, silver and gold sales warehouse for CRM and ERP data, built from Spark DataFrame jobs."""

__version__ = "0.1.0"
