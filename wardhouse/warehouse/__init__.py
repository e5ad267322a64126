"""The star schema: six dimensions, two fact tables and the reports built on them."""
