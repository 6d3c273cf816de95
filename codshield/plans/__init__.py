"""Named jobs: each reads the tables of one data folder and runs operators over them."""
