"""End-to-end jobs composed from sources and operators: reports and loads."""
