"""Operators that prepare training text: cleaning, de-duplication, filtering, formatting and packing.

Every module holds one operator with its own general interface.  ``queries``
applies them to a folder of tables.

Tables may have more columns than an operator asks for, also ones named like its
own or like those it returns: they are ignored.  An empty table gives no rows.
"""
