"""reachlist: list matching and audience building for healthcare-professional campaigns on Spark.

Client contact lists arrive messy: free-text headers, float-damaged identifiers, names in
mixed case, ZIP+4 codes.  The library recognises and cleans their key columns, matches the
rows to a member table by NPI, ME number or name and ZIP, removes suppressed people, adds
audiences chosen by specialty or by recent drug-lookup behaviour, caps and splits the
result, and writes reach reports and client data-sharing files.

Every operator is a function from DataFrames to a DataFrame, so a whole job is one lazy
Spark plan that Catalyst optimises end to end.
"""

__version__ = "0.1.0"
