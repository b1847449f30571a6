"""Source, staging, dimension and fact definitions for the energy warehouse and data mart.

Glossary: *annee* year, *conso* consumption, *pdl* delivery points, *filiere* energy type,
*operateur* grid operator, *NAF* industry code, *domaine de tension* voltage level, *indqual*
quality index, *igrm* monthly renewable-gas indicator. Energy is in MWh.
"""
