"""Monthly batch jobs: land, convert, load, refresh and compact."""
