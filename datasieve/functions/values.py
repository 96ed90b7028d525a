"""Reference value lists of the marketplace data.

The lists are part of the rules: a value is valid when it matches one entry
(after the case folding its rule applies). They are kept in natural order.
"""

# The 27 two-letter codes of the Brazilian states and federal district.
STATES = (
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
    "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO",
)

# The 8 order statuses, lower case.
ORDER_STATUSES = (
    "approved", "canceled", "created", "delivered", "invoiced", "processing", "shipped",
    "unavailable",
)

# The 5 payment types, lower case.
PAYMENT_TYPES = ("boleto", "credit_card", "debit_card", "not_defined", "voucher")

# The 73 product category names, lower case.
PRODUCT_CATEGORIES = (
    "agro_industria_e_comercio", "alimentos", "alimentos_bebidas", "artes",
    "artes_e_artesanato", "artigos_de_festas", "artigos_de_natal", "audio", "automotivo",
    "bebes", "bebidas", "beleza_saude", "brinquedos", "cama_mesa_banho", "casa_conforto",
    "casa_conforto_2", "casa_construcao", "cds_dvds_musicais", "cine_foto", "climatizacao",
    "consoles_games", "construcao_ferramentas_construcao",
    "construcao_ferramentas_ferramentas", "construcao_ferramentas_iluminacao",
    "construcao_ferramentas_jardim", "construcao_ferramentas_seguranca", "cool_stuff",
    "dvds_blu_ray", "eletrodomesticos", "eletrodomesticos_2", "eletronicos",
    "eletroportateis", "esporte_lazer", "fashion_bolsas_e_acessorios", "fashion_calcados",
    "fashion_esporte", "fashion_roupa_feminina", "fashion_roupa_infanto_juvenil",
    "fashion_roupa_masculina", "fashion_underwear_e_moda_praia", "ferramentas_jardim",
    "flores", "fraldas_higiene", "industria_comercio_e_negocios", "informatica_acessorios",
    "instrumentos_musicais", "la_cuisine", "livros_importados", "livros_interesse_geral",
    "livros_tecnicos", "malas_acessorios", "market_place", "moveis_colchao_e_estofado",
    "moveis_cozinha_area_de_servico_jantar_e_jardim", "moveis_decoracao",
    "moveis_escritorio", "moveis_quarto", "moveis_sala", "musica", "papelaria", "pc_gamer",
    "pcs", "perfumaria", "pet_shop", "portateis_casa_forno_e_cafe",
    "portateis_cozinha_e_preparadores_de_alimentos", "relogios_presentes",
    "seguros_e_servicos", "sinalizacao_e_seguranca", "tablets_impressao_imagem",
    "telefonia", "telefonia_fixa", "utilidades_domesticas",
)
