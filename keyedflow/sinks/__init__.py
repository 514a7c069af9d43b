"""Writers. Each sink has a DataFrame half that shapes or merges rows (testable
anywhere) and a partition-parallel write half for the external system."""
