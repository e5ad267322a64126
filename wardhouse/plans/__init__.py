"""End-to-end jobs: intake, warehouse load, publishing and the nightly pipeline."""
