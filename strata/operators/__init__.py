"""General DataFrame operators.

Each one takes DataFrames, column names and the run's clock and returns a DataFrame;
none of them knows about wells or prices. Version columns of Type 2 tables are named
``Effective_From``, ``Effective_To``, ``Is_Current``, ``Created_At`` and ``Updated_At``.
"""
