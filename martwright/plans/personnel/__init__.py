"""Personnel jobs: normalizing the flat export, and replaying the database's change log."""
